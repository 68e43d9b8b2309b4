WITH timely AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, viewed_at) AS window_start
    FROM page_views
    WHERE epoch_us(received_at) - epoch_us(viewed_at) BETWEEN 0 AND 9999999
)
SELECT window_start, count(*) AS views, avg(load_ms) FILTER (isfinite(load_ms)) AS mean_load_ms
FROM timely
WHERE window_start + INTERVAL 20 SECOND <= (SELECT max(viewed_at) FROM timely)
GROUP BY window_start
