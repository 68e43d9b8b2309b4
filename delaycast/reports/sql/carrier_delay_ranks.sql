SELECT flight_id, carrier, rank() OVER by_delay AS min_rank,
       min_rank + (count(*) OVER (PARTITION BY carrier, arr_delay) - 1) / 2 AS mean_rank,
       dense_rank() OVER by_delay AS distinct_rank, percent_rank() OVER by_delay AS relative_rank,
       cume_dist() OVER by_delay AS cumulative_share,
       ntile(10) OVER (PARTITION BY carrier ORDER BY arr_delay, flight_id) AS decile
FROM (SELECT DISTINCT * FROM flights)
WHERE carrier IS NOT NULL AND isfinite(arr_delay)
WINDOW by_delay AS (PARTITION BY carrier ORDER BY arr_delay)
