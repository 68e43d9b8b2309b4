WITH words AS (SELECT received_at, unnest(string_split(body, ' ')) AS word FROM reviews),
scores AS (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS window_start, word,
           count(*) AS occurrences, sum(weight)::BIGINT AS score
    FROM words JOIN lexicon USING (word)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY score DESC, word) AS place,
       word, occurrences, score
FROM scores
QUALIFY place <= 5
