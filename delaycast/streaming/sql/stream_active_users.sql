SELECT time_bucket(INTERVAL 2 SECOND, received_at) - to_seconds(back) AS window_start,
       count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(range(0, 16, 2)) AS back FROM page_views)
WHERE user_id IS NOT NULL AND received_at < window_start + INTERVAL 15 SECOND
GROUP BY window_start
