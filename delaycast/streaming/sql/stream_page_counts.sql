SELECT 1 AS window_seconds, date_trunc('second', received_at) AS window_start, url,
       count(*) AS views
FROM page_views
GROUP BY ALL
UNION ALL
SELECT 10, time_bucket(INTERVAL 2 SECOND, received_at) - to_seconds(back), url, count(*)
FROM (SELECT *, unnest(range(0, 10, 2)) AS back FROM page_views)
GROUP BY ALL
