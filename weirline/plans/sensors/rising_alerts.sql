WITH watched AS (SELECT * FROM $temperatures WHERE ts IS NOT NULL)
SELECT interval_ms, rise_seq, id, rise_ms + interval_ms AS alert_ms
FROM (SELECT *, unnest([1, 10000])::BIGINT AS interval_ms FROM $temperature_runs)
WHERE rise_seq IS NOT NULL AND (fall_ms IS NULL OR fall_ms > alert_ms)
