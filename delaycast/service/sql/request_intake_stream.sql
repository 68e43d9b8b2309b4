WITH parsed AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM prediction_requests
), requests AS (
    SELECT message_id, doc ->> 'RequestId' AS request_id,
           try_cast(doc ->> 'FlightDate' AS DATE) AS flight_date, doc ->> 'Carrier' AS carrier,
           doc ->> 'Origin' AS origin, doc ->> 'Dest' AS dest,
           try_cast(doc ->> 'DepDelay' AS DOUBLE) AS dep_delay
    FROM parsed
    WHERE json_type(doc, 'RequestId') = 'VARCHAR' AND json_type(doc, 'Carrier') = 'VARCHAR'
      AND json_type(doc, 'Origin') = 'VARCHAR' AND json_type(doc, 'Dest') = 'VARCHAR'
      AND json_type(doc, 'DepDelay') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND regexp_full_match(doc ->> 'FlightDate', '\d{4}-\d\d-\d\d')
      AND flight_date >= DATE '0001-01-01'
), distances AS (
    SELECT origin, dest, min(distance) AS distance
    FROM route_distances WHERE isfinite(distance) GROUP BY origin, dest
)
SELECT message_id,
       CASE WHEN request_id IS NULL THEN 'malformed'
            WHEN distance IS NULL THEN 'no_distance' ELSE 'ok' END AS status,
       request_id, flight_date, carrier, origin, dest, origin || '-' || dest AS route, dep_delay,
       distance, day(flight_date) AS day_of_month, dayofweek(flight_date) + 1 AS day_of_week,
       dayofyear(flight_date) AS day_of_year
FROM parsed LEFT JOIN requests USING (message_id) LEFT JOIN distances USING (origin, dest)
