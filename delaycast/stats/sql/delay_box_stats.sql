WITH boxed AS (
    SELECT carrier, arr_delay, quantile_disc(arr_delay, 0.25) OVER whole AS q1,
           quantile_disc(arr_delay, 0.5) OVER whole AS q2,
           quantile_disc(arr_delay, 0.75) OVER whole AS q3,
           arr_delay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT DISTINCT * FROM flights)
    WHERE isfinite(arr_delay)
    WINDOW whole AS (PARTITION BY carrier)
)
SELECT carrier, count(*) AS n, q1, q2, q3, min(arr_delay) FILTER (inside) AS low_whisker,
       max(arr_delay) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY carrier, q1, q2, q3
