WITH long AS (
    SELECT if(isfinite(distance) AND distance > 0, distance, NULL) AS weight,
           unnest(['dep_delay', 'arr_delay', 'distance']) AS field,
           unnest([dep_delay, arr_delay, distance]) AS raw
    FROM (SELECT DISTINCT * FROM flights)
), cleaned AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM long
)
SELECT field, count(*) - count(raw) AS null_count, count(raw) - count(x) AS non_finite,
       count(x) AS n, count(*) FILTER (x <> 0) AS non_zero, avg(x) AS mean,
       stddev_samp(x) AS std_dev, min(x) AS minimum, quantile_disc(x, 0.25) AS q1,
       quantile_disc(x, 0.5) AS q2, quantile_disc(x, 0.75) AS q3, max(x) AS maximum,
       sum(abs(x)) AS l1_norm, sqrt(sum(x * x)) AS l2_norm,
       sum(x * weight) / sum(weight) FILTER (x IS NOT NULL) AS weighted_mean
FROM cleaned
GROUP BY field
