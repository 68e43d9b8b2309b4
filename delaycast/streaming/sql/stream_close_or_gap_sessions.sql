WITH counted AS (
    SELECT user_id, event_time, event_type = 'CLOSE_SESSION' AS closes,
           row_number() OVER (ORDER BY event_time, event_type = 'CLOSE_SESSION') AS place
    FROM session_events
    WHERE user_id IS NOT NULL AND event_type IN ('NEW_EVENT', 'CLOSE_SESSION')
      AND epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 9999999
), marked AS (
    SELECT *, lag(closes) OVER in_order
              OR event_time >= lag(event_time) OVER in_order + INTERVAL 5 SECOND AS starts
    FROM counted
    WINDOW in_order AS (PARTITION BY user_id ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY place) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS session_start,
       max(event_time) + to_seconds(if(bool_or(closes), 0, 5)) AS session_end,
       (epoch_us(session_end) - epoch_us(session_start)) // 1000 AS duration_ms,
       count(*) AS event_count
FROM numbered
GROUP BY user_id, visit
HAVING session_end + INTERVAL 10 SECOND < (SELECT max(event_time) FROM counted)
