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
), ranked AS (
    SELECT flight_id, field, x,
           rank() OVER (PARTITION BY field ORDER BY x)
               + (count(*) OVER (PARTITION BY field, x) - 1) / 2 AS r
    FROM (UNPIVOT usable ON arr_delay, dep_delay, distance, day_of_month, day_of_week, day_of_year
          INTO NAME field VALUE x)
)
SELECT a.field AS field_a, b.field AS field_b, nullif(corr(a.x, b.x), 'NaN') AS pearson,
       nullif(corr(a.r, b.r), 'NaN') AS spearman
FROM ranked a JOIN ranked b USING (flight_id)
GROUP BY ALL
