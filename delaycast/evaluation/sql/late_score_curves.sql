WITH steps AS (
    SELECT dep_delay AS threshold, count(*) FILTER (arr_delay >= 30) AS late,
           count(*) FILTER (arr_delay < 30) AS fine
    FROM (SELECT DISTINCT * FROM flights)
    WHERE isfinite(dep_delay) AND isfinite(arr_delay)
    GROUP BY dep_delay
), points AS (
    SELECT threshold,
           coalesce(sum(late) OVER falling / nullif(sum(late) OVER (), 0), 0) AS tpr,
           coalesce(sum(fine) OVER falling / nullif(sum(fine) OVER (), 0), 0) AS fpr,
           sum(late) OVER falling / sum(late + fine) OVER falling AS p,
           2 * sum(late) OVER falling / (sum(late + fine) OVER falling + sum(late) OVER ()) AS f1
    FROM steps
    WINDOW falling AS (ORDER BY threshold DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS roc,
           (tpr - lag(tpr, 1, 0) OVER falling) * (p + lag(p, 1, p) OVER falling) / 2 AS pr
    FROM points
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT threshold, tpr AS true_rate, fpr AS false_rate, p AS hit_precision, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS best,
       sum(roc) OVER () + (1 - max(fpr) OVER ()) * (1 + max(tpr) OVER ()) / 2 AS roc_area,
       sum(pr) OVER () AS pr_area
FROM strips
