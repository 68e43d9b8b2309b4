SELECT flight_id, copies,
       if(flight_date IS NULL OR carrier || flight_num || origin IS NULL, flight_id,
          max(flight_id) OVER (PARTITION BY flight_date, carrier, flight_num, origin)) AS kept_id,
       kept_id <> flight_id AS is_duplicate
FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)
