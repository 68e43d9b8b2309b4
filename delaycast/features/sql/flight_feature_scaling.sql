WITH long AS (
    SELECT flight_id, unnest(['dep_delay', 'distance']) AS field,
           unnest([dep_delay, distance]) AS raw
    FROM (SELECT DISTINCT * FROM flights)
), cleaned AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM long
), scales AS (
    SELECT field, stddev_samp(x) AS spread, min(x) AS lo, max(x) AS hi, max(abs(x)) AS size,
           quantile_disc(x, 0.75) - quantile_disc(x, 0.25) AS box
    FROM cleaned GROUP BY field
)
SELECT flight_id, field, if(spread > 0, x / spread, 0) AS by_std,
       if(hi > lo, (x - lo) / (hi - lo), 0.5) AS by_range, if(size > 0, x / size, 0) AS by_max_abs,
       if(box > 0, x / box, 0) AS by_quartiles
FROM cleaned JOIN scales USING (field)
WHERE x IS NOT NULL
