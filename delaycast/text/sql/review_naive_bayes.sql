WITH texts AS (
    SELECT DISTINCT review_id, body, if(isfinite(rating), rating > 2.5, NULL) AS good
    FROM reviews WHERE body IS NOT NULL
), terms AS (
    SELECT review_id, good, unnest(regexp_extract_all(lower(body), '[^ \t\n\x0B\f\r]+')) AS term
    FROM texts
), counts AS (
    SELECT term, count(*) FILTER (good) + 1 AS pro, count(*) FILTER (NOT good) + 1 AS con
    FROM terms WHERE good IS NOT NULL GROUP BY term
), weights AS (
    SELECT term, ln(pro / sum(pro) OVER ()) - ln(con / sum(con) OVER ()) AS weight FROM counts
), odds AS (
    SELECT review_id, coalesce(sum(weight), 0) + (
        SELECT ln((count(*) FILTER (good) + 1) / (count(*) FILTER (NOT good) + 1)) FROM texts
    ) AS log_odds
    FROM texts LEFT JOIN terms USING (review_id) LEFT JOIN weights USING (term)
    GROUP BY review_id
)
SELECT *, log_odds > 1e-9 AS liked FROM odds
