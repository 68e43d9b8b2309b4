WITH usable AS (
    SELECT DISTINCT *,
           CASE WHEN arr_delay < -15 THEN 0 WHEN arr_delay < 0 THEN 1
                WHEN arr_delay < 30 THEN 2 ELSE 3 END AS bucket,
           day(flight_date) AS day_of_month,
           dayofweek(flight_date) + 1 AS day_of_week,
           dayofyear(flight_date) AS day_of_year
    FROM flights
    WHERE flight_date IS NOT NULL AND carrier || origin || dest IS NOT NULL
      AND isfinite(dep_delay) AND isfinite(arr_delay) AND isfinite(distance)
), requests AS (
    SELECT received_at, doc ->> 'Carrier' AS carrier, doc ->> 'Origin' AS origin,
           doc ->> 'Dest' AS dest, try_cast(doc ->> 'DepDelay' AS DOUBLE) AS dep_delay
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
          FROM prediction_requests)
    WHERE json_type(doc, 'RequestId') = 'VARCHAR' AND json_type(doc, 'Carrier') = 'VARCHAR'
      AND json_type(doc, 'Origin') = 'VARCHAR' AND json_type(doc, 'Dest') = 'VARCHAR'
      AND json_type(doc, 'DepDelay') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND regexp_full_match(doc ->> 'FlightDate', '\d{4}-\d\d-\d\d')
      AND try_cast(doc ->> 'FlightDate' AS DATE) >= DATE '0001-01-01'
), judged AS (
    SELECT carrier, origin, dest, count(*) AS messages, max(received_at) AS last_asked,
           NOT EXISTS (FROM route_distances d WHERE d.origin = r.origin AND d.dest = r.dest
                       AND isfinite(d.distance)) AS lacks_distance,
           NOT EXISTS (FROM usable u WHERE u.carrier = r.carrier) AS lacks_carrier_history,
           NOT EXISTS (FROM usable u WHERE u.origin = r.origin AND u.dest = r.dest)
               AS lacks_route_history
    FROM requests r
    GROUP BY carrier, origin, dest
)
SELECT * FROM judged WHERE lacks_distance OR lacks_carrier_history OR lacks_route_history
