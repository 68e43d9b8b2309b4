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
), both_sides AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start,
           unnest(['carrier', 'origin', 'dest', 'departure_class']) AS field,
           unnest([carrier, origin, dest,
                   concat(dep_delay >= -15, dep_delay >= 0, dep_delay >= 30)]) AS value
    FROM (FROM requests UNION ALL BY NAME FROM usable)
), shares AS (
    SELECT *, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, field) AS share
    FROM both_sides GROUP BY month_start, field, value
)
SELECT asked.month_start, field, sum(asked.n)::BIGINT AS requests,
       1 - sum(least(asked.share, coalesce(learnt.share, 0))) AS shift,
       sum(if(learnt.n IS NULL, asked.share, 0)) AS unseen_share
FROM (FROM shares WHERE month_start IS NOT NULL) asked
LEFT JOIN (FROM shares WHERE month_start IS NULL) learnt USING (field, value)
GROUP BY asked.month_start, field
