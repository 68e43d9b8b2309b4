SELECT flight_id, tail_num, lag(flight_id) OVER legs AS previous_id,
       lead(flight_id) OVER legs AS next_id,
       lag(if(isfinite(arr_delay), arr_delay, NULL)) OVER legs AS inbound_delay,
       if(isfinite(dep_delay), dep_delay, NULL) - inbound_delay AS added_delay,
       added_delay / nullif(inbound_delay, 0) AS relative_change,
       (epoch_us(sched_dep) - epoch_us(lag(sched_arr) OVER legs)) / 60e6 AS ground_minutes
FROM (SELECT DISTINCT * FROM flights)
WHERE tail_num IS NOT NULL AND sched_dep IS NOT NULL AND cancelled IS NOT TRUE
WINDOW legs AS (PARTITION BY tail_num ORDER BY sched_dep, flight_id)
