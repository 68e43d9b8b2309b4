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
), long AS (
    SELECT bucket, unnest(range(5)) AS place,
           unnest(['dep_delay', 'distance', 'day_of_month', 'day_of_week', 'day_of_year']) AS feature,
           unnest([dep_delay, distance, day_of_month, day_of_week, day_of_year]) AS x
    FROM usable
), centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall,
           avg(x) OVER (PARTITION BY feature, bucket) AS own
    FROM long
), figures AS (
    SELECT feature, place, count(DISTINCT x) AS distinct_values, var_samp(x) AS sample_variance,
           sum((own - overall) ^ 2) * (count(*) - count(DISTINCT bucket))
               / nullif(sum((x - own) ^ 2) * (count(DISTINCT bucket) - 1), 0) AS f_statistic
    FROM centred GROUP BY feature, place
)
SELECT feature, distinct_values, distinct_values <= 10 AS categorical, sample_variance,
       coalesce(sample_variance > 8, false) AS varies, f_statistic,
       f_statistic IS NOT NULL
           AND row_number() OVER (ORDER BY f_statistic DESC NULLS LAST, place) = 1 AS selected
FROM figures
