WITH legs AS (
    SELECT *, row_number() OVER in_order AS place, lag(dest) OVER in_order AS came_to
    FROM (SELECT DISTINCT * FROM flights)
    WHERE tail_num || origin || dest IS NOT NULL AND flight_date IS NOT NULL
      AND sched_dep IS NOT NULL AND cancelled IS NOT TRUE
    WINDOW in_order AS (PARTITION BY tail_num, flight_date ORDER BY sched_dep, flight_id)
)
SELECT tail_num, flight_date, list(origin || '-' || dest ORDER BY place) AS routes,
       list_sort(list_distinct(list(origin) || list(dest))) AS airports,
       arg_min(origin, place) AS first_origin, arg_max(dest, place) AS last_dest,
       count(*) FILTER (origin <> came_to) AS breaks,
       first(flight_id ORDER BY arr_delay DESC, flight_id)
           FILTER (isfinite(arr_delay)) AS worst_flight_id
FROM legs
GROUP BY tail_num, flight_date
