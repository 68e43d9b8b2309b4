WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), means AS (
    SELECT p.vec_id, q.label AS towards, avg(list_distance(p.v, q.v) ^ 2) AS distance
    FROM vectors p JOIN vectors q ON p.vec_id <> q.vec_id
    GROUP BY ALL
), sides AS (
    SELECT vec_id, label, min(distance) FILTER (towards = label) AS a,
           min(distance) FILTER (towards <> label) AS b
    FROM vectors LEFT JOIN means USING (vec_id)
    WHERE label IS NOT NULL
    GROUP BY vec_id, label
)
SELECT vec_id, label,
       CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
FROM sides
