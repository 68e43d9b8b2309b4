SELECT time_bucket(INTERVAL 2 SECOND, received_at) - to_seconds(back) AS window_start, zip_code,
       count(*) AS views, count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       errors / views AS error_rate, 20 * errors > views AS flagged
FROM (SELECT *, unnest(range(0, 30, 2)) AS back FROM page_views)
GROUP BY window_start, zip_code
