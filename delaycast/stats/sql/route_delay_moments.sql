WITH placed AS (
    SELECT origin, dest, dep_delay, arr_delay, arr_delay - avg(arr_delay) OVER route AS d,
           count(*) OVER route AS size, row_number() OVER (route ORDER BY arr_delay) AS place
    FROM (SELECT DISTINCT * FROM flights)
    WHERE origin || dest IS NOT NULL AND isfinite(dep_delay) AND isfinite(arr_delay)
    WINDOW route AS (PARTITION BY origin, dest)
)
SELECT origin, dest, count(*) AS n, var_samp(arr_delay) AS sample_variance,
       if(sample_variance > 0, avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skew,
       if(sample_variance > 0, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS excess_kurtosis,
       avg(abs(d)) AS mean_abs_deviation,
       avg(arr_delay) FILTER (place > size // 10 AND place <= size - size // 10) AS trimmed_mean,
       covar_samp(arr_delay, dep_delay) AS covariance,
       covariance / nullif(stddev_samp(arr_delay) * stddev_samp(dep_delay), 0) AS correlation
FROM placed
GROUP BY origin, dest
