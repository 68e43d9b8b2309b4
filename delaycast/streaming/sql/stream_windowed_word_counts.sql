WITH words AS (SELECT received_at, unnest(string_split(body, ' ')) AS word FROM reviews)
SELECT time_bucket(INTERVAL 5 SECOND, received_at) - to_seconds(back) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS occurrences
FROM (SELECT *, unnest([0, 5]) AS back FROM words)
GROUP BY window_start, word
