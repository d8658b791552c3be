SELECT *, CASE WHEN created_ts IS NULL THEN 'not_created'
               WHEN paid_ts IS NULL THEN 'unpaid'
               WHEN paid_ts - created_ts > 900 THEN 'paid_late'
               ELSE 'paid' END AS outcome
FROM (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_ts,
           min(ts) FILTER (event_type = 'pay') AS paid_ts
    FROM order_log WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY order_id
)
