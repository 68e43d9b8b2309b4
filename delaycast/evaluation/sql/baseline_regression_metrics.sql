WITH compared AS (
    SELECT *, avg(arr_delay) OVER (PARTITION BY carrier) AS usual
    FROM (SELECT DISTINCT * FROM flights)
    WHERE isfinite(dep_delay) AND isfinite(arr_delay)
)
SELECT carrier, count(*) AS n, avg((dep_delay - arr_delay) ^ 2) AS mse, sqrt(mse) AS rmse,
       avg(abs(dep_delay - arr_delay)) AS mae, 1 - mse / nullif(var_pop(arr_delay), 0) AS r2,
       avg((dep_delay - usual) ^ 2) AS explained_variance
FROM compared
GROUP BY carrier
