WITH requests AS (
    SELECT message_id, received_at, doc ->> 'Carrier' AS carrier, doc ->> 'Origin' AS origin,
           doc ->> 'Dest' AS dest
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
          FROM prediction_requests)
    WHERE json_type(doc, 'Carrier') = 'VARCHAR' AND json_type(doc, 'Origin') = 'VARCHAR'
      AND json_type(doc, 'Dest') = 'VARCHAR'
), candidates AS (
    SELECT message_id, flight_id, epoch_us(sched_dep) - epoch_us(received_at) AS ahead
    FROM requests JOIN flights USING (carrier, origin, dest)
    WHERE abs(ahead) <= 7 * 86400e6
)
SELECT message_id,
       first(flight_id ORDER BY ahead DESC, flight_id) FILTER (ahead <= 0) AS previous_id,
       first(flight_id ORDER BY ahead, flight_id) FILTER (ahead >= 0) AS next_id,
       first(flight_id ORDER BY abs(ahead), ahead, flight_id) AS nearest_id
FROM requests LEFT JOIN candidates USING (message_id)
GROUP BY message_id
