SELECT flight_id, origin, dest, count(*) OVER route AS route_flights,
       avg(arr_delay) OVER route AS route_mean, arr_delay - route_mean AS deviation,
       deviation / nullif(stddev_samp(arr_delay) OVER route, 0) AS z_score
FROM (SELECT DISTINCT * FROM flights)
WHERE origin IS NOT NULL AND dest IS NOT NULL AND isfinite(arr_delay)
WINDOW route AS (PARTITION BY origin, dest)
QUALIFY route_flights >= 5
