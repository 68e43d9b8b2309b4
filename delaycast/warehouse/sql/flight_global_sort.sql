SELECT flight_id, arr_delay,
       row_number() OVER (ORDER BY arr_delay NULLS LAST, flight_id) - 1 AS sort_index
FROM (SELECT DISTINCT * FROM flights)
