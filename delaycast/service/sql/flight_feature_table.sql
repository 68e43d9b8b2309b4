WITH usable AS (
    SELECT DISTINCT *,
           CASE WHEN arr_delay < -15 THEN 0 WHEN arr_delay < 0 THEN 1
                WHEN arr_delay < 30 THEN 2 ELSE 3 END AS bucket,
           day(flight_date) AS day_of_month,
           dayofweek(flight_date) + 1 AS day_of_week,
           dayofyear(flight_date) AS day_of_year
    FROM flights
    WHERE flight_date IS NOT NULL AND carrier || origin || dest IS NOT NULL
      AND isfinite(dep_delay) AND isfinite(arr_delay) AND isfinite(distance)
), counted AS (
    SELECT *, origin || '-' || dest AS route,
           count(*) OVER (PARTITION BY carrier) AS of_carrier,
           count(*) OVER (PARTITION BY origin) AS of_origin,
           count(*) OVER (PARTITION BY dest) AS of_dest,
           count(*) OVER (PARTITION BY origin || '-' || dest) AS of_route
    FROM usable
)
SELECT flight_id, bucket, route, dep_delay, distance, day_of_month, day_of_week, day_of_year,
       dense_rank() OVER (ORDER BY of_carrier DESC, carrier) - 1 AS carrier_index,
       dense_rank() OVER (ORDER BY of_origin DESC, origin) - 1 AS origin_index,
       dense_rank() OVER (ORDER BY of_dest DESC, dest) - 1 AS dest_index,
       dense_rank() OVER (ORDER BY of_route DESC, route) - 1 AS route_index
FROM counted
