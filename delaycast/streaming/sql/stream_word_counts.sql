WITH words AS (SELECT received_at, unnest(string_split(body, ' ')) AS word FROM reviews)
SELECT word, count(*) AS occurrences
FROM (SELECT word FROM words UNION ALL VALUES ('hello'), ('world'))
GROUP BY word
