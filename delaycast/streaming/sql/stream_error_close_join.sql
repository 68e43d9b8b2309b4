WITH failures AS (
    SELECT * FROM page_views
    WHERE user_id IS NOT NULL AND status <> 200
      AND epoch_us(received_at) - epoch_us(viewed_at) BETWEEN 0 AND 9999999
), closes AS (
    SELECT * FROM session_events
    WHERE event_type = 'CLOSE_SESSION'
      AND epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 9999999
)
SELECT view_id, session_event_id, f.user_id, viewed_at, event_time AS closed_at
FROM failures f
LEFT JOIN closes c
  ON c.user_id = f.user_id AND event_time BETWEEN viewed_at AND viewed_at + INTERVAL 10 SECOND
