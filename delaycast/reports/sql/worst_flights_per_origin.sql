SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY arr_delay DESC, flight_id) AS place,
       flight_id, arr_delay
FROM (SELECT DISTINCT * FROM flights)
WHERE origin IS NOT NULL AND isfinite(arr_delay)
QUALIFY place <= 5
