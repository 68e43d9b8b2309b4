WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), slots AS (
    SELECT vec_id, v, unnest(range(64)) AS slot, unnest(v) AS x,
           list_sum(list_transform(v, lambda y: abs(y))) AS l1, sqrt(list_dot_product(v, v)) AS l2
    FROM vectors
)
SELECT vec_id, slot, if(l1 > 0, x / l1, 0) AS unit_l1, if(l2 > 0, x / l2, 0) AS unit_l2,
       x * slot AS weighted,
       sqrt(if(slot = 0, 1, 2) / 64) * list_sum(
           list_transform(v, lambda y, i: y * cos(pi() * slot * (2 * i - 1) / 128))) AS cosine_term
FROM slots
