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
)
SELECT bucket::DOUBLE AS label, dep_delay, distance, day_of_month::DOUBLE AS day_of_month,
       day_of_week::DOUBLE AS day_of_week, day_of_year::DOUBLE AS day_of_year,
       3 + (dep_delay <> 0)::INT + (distance <> 0)::INT AS stored_values
FROM usable
