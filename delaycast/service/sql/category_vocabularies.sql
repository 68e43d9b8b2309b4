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
), labels AS (
    UNPIVOT (SELECT carrier, origin, dest, origin || '-' || dest AS route FROM usable)
    ON carrier, origin, dest, route INTO NAME field VALUE label
)
SELECT field, label,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, label) - 1 AS label_index,
       count(*) AS flights
FROM labels
GROUP BY field, label
