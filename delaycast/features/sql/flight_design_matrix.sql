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
), levels AS (
    SELECT list(carrier ORDER BY n DESC, carrier)[:-2] AS kept
    FROM (SELECT carrier, count(*) AS n FROM usable GROUP BY carrier)
), terms AS (
    SELECT *, dep_delay AS x, distance AS y, (SELECT kept FROM levels) AS kept FROM usable
)
SELECT flight_id, arr_delay AS label,
       list_transform(kept, lambda c: (c = carrier)::DOUBLE) AS carrier_flags,
       list_transform(kept, lambda c: if(c = carrier, x, 0)) AS carrier_by_delay,
       [x, x ^ 2, x ^ 3, y, x * y, x ^ 2 * y, y ^ 2, x * y ^ 2, y ^ 3] AS powers
FROM terms
