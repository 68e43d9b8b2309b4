WITH long AS (
    SELECT flight_id, unnest(['dep_delay', 'distance']) AS field,
           unnest([dep_delay, distance]) AS raw
    FROM (SELECT DISTINCT * FROM flights)
), cleaned AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM long
), fills AS (
    SELECT field, avg(x) AS mean, quantile_disc(x, 0.5) AS median,
           first(x ORDER BY repeats DESC, x) AS commonest
    FROM (SELECT *, count(*) OVER (PARTITION BY field, x) AS repeats FROM cleaned)
    WHERE x IS NOT NULL
    GROUP BY field
)
SELECT flight_id, field, x IS NULL AS was_missing, coalesce(x, mean) AS by_mean,
       coalesce(x, median) AS by_median, coalesce(x, commonest) AS by_mode
FROM cleaned LEFT JOIN fills USING (field)
