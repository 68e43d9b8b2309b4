WITH texts AS (
    SELECT DISTINCT * FROM reviews WHERE body IS NOT NULL
), terms AS (
    SELECT review_id, unnest(regexp_extract_all(lower(body), '[^ \t\n\x0B\f\r]+')) AS term
    FROM texts
)
SELECT review_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS review_count,
       occurrences * ln((SELECT count(*) + 1 FROM texts) / (review_count + 1)) AS tf_idf
FROM terms
GROUP BY review_id, term
QUALIFY review_count >= 2
