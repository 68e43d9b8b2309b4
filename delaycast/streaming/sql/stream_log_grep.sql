SELECT date_trunc('minute', received_at) AS window_start, count(*) AS line_count,
       count(*) FILTER (contains(line, 'the')) AS match_count
FROM access_log
GROUP BY window_start
