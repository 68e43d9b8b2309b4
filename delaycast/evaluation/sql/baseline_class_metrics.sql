WITH classed AS (
    SELECT (arr_delay >= -15)::INT + (arr_delay >= 0)::INT + (arr_delay >= 30)::INT AS bucket,
           (dep_delay >= -15)::INT + (dep_delay >= 0)::INT + (dep_delay >= 30)::INT AS guess
    FROM (SELECT DISTINCT * FROM flights)
    WHERE isfinite(dep_delay) AND isfinite(arr_delay)
), chances AS (
    SELECT count(*) OVER (PARTITION BY guess, bucket) / count(*) OVER (PARTITION BY guess) AS p
    FROM classed
), classes AS (
    SELECT bucket, count(*) AS size, count(*) FILTER (guess = bucket) AS hits,
           count(*) FILTER (guess = 0) AS as_0, count(*) FILTER (guess = 1) AS as_1,
           count(*) FILTER (guess = 2) AS as_2, count(*) FILTER (guess = 3) AS as_3,
           (SELECT count(*) FROM classed other WHERE other.guess = c.bucket) AS claimed
    FROM classed c GROUP BY bucket
), rated AS (
    SELECT *, if(hits > 0, hits / claimed, 0) AS p, hits / size AS r,
           if(hits > 0, 2 * p * r / (p + r), 0) AS f1
    FROM classes
)
SELECT bucket, as_0, as_1, as_2, as_3, p AS class_precision, r AS class_recall, f1 AS class_f1,
       sum(hits) OVER () / sum(size) OVER () AS accuracy,
       sum(f1 * size) OVER () / sum(size) OVER () AS weighted_f1,
       (SELECT avg(-ln(p)) FROM chances) AS log_loss
FROM rated
