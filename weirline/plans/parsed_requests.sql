-- The valid lines of access_log, typed. A real time reads the same when it is written again.
SELECT seq, f[1] AS ip, f[2] AS user_id, epoch_ms(moment) AS ts, f[6] AS http_method, f[7] AS url
FROM (
    SELECT seq, string_split(line, ' ') AS f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
)
WHERE f[7] <> '' AND length(f[4]) = 19 AND strftime(moment, '%d/%m/%Y:%H:%M:%S') = f[4]
