WITH marked AS (
    SELECT user_id, viewed_at,
           viewed_at > lag(viewed_at) OVER in_order + INTERVAL 10 SECOND AS starts
    FROM page_views
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY viewed_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY viewed_at) AS visit
    FROM marked
)
SELECT user_id, min(viewed_at) AS session_start,
       max(viewed_at) + INTERVAL 10 SECOND AS session_end,
       (epoch_us(session_end) - epoch_us(session_start)) // 1000 AS duration_ms, count(*) AS views
FROM numbered
GROUP BY user_id, visit
