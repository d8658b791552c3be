SELECT *
FROM (
    SELECT seq, unnest(['user_id', 'behavior', 'channel', 'ts']) AS entry_name,
           unnest([user_id::VARCHAR, behavior, channel, ts::VARCHAR]) AS entry_value
    FROM marketing_events
)
WHERE entry_value IS NOT NULL
