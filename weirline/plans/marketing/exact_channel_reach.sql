-- The exact figures that channel_reach_approx estimates.
SELECT channel, (floor(ts / 300000)::BIGINT + step) * 300000 AS window_end_ms, count(*) AS cnt,
       count(DISTINCT user_id) AS approx_users
FROM (SELECT *, unnest(range(1, 13)) AS step FROM marketing_events)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
GROUP BY ALL
