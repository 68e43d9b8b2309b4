WITH kept AS (
    SELECT review_id, list_filter(
        regexp_extract_all(lower(body), '[\p{L}\p{Nd}]+'),
        lambda t: t NOT IN ('a', 'and', 'at', 'for', 'in', 'is', 'it', 'of', 'the', 'to', 'was', 'with')
    ) AS words
    FROM (SELECT DISTINCT * FROM reviews)
), pairs AS (
    SELECT review_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS bigram FROM kept
)
SELECT bigram, count(*) AS occurrences, count(DISTINCT review_id) AS review_count
FROM pairs
GROUP BY bigram
