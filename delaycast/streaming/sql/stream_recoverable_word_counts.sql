WITH words AS (SELECT received_at, unnest(string_split(body, ' ')) AS word FROM reviews)
SELECT word, count(*) AS occurrences,
       (SELECT count(*) FROM words WHERE word IN ('a', 'b', 'c')) AS dropped_total
FROM words
WHERE word NOT IN ('a', 'b', 'c')
GROUP BY word
