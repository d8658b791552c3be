SELECT window_end_ms,
       '窗口结束时间:' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.0')
       || chr(10)
       || string_agg(format('NO {}: 商品ID = {} 热门度 = {}', row_num, item_id, cnt), chr(10)
                     ORDER BY row_num)
       || chr(10) || repeat('=', 36) || chr(10) || chr(10) AS report
FROM $hot_items_sql
GROUP BY window_end_ms
