WITH latest AS (
    SELECT flight_id,
           arg_max(flight_date, (issued_at, update_id)) AS flight_date,
           arg_max(carrier, (issued_at, update_id)) AS carrier,
           arg_max(origin, (issued_at, update_id)) AS origin,
           arg_max(dest, (issued_at, update_id)) AS dest,
           arg_max(tail_num, (issued_at, update_id)) AS tail_num,
           arg_max(dep_delay, (issued_at, update_id)) AS dep_delay,
           arg_max(arr_delay, (issued_at, update_id)) AS arr_delay
    FROM flight_updates
    GROUP BY flight_id
), sides AS (
    SELECT flight_id,
           unnest(['flight_date', 'carrier', 'origin', 'dest', 'tail_num',
                   'dep_delay', 'arr_delay']) AS field,
           unnest([f.flight_date::VARCHAR, f.carrier, f.origin, f.dest, f.tail_num]) AS old_text,
           unnest([u.flight_date::VARCHAR, u.carrier, u.origin, u.dest, u.tail_num]) AS new_text,
           unnest([NULL, NULL, NULL, NULL, NULL, f.dep_delay, f.arr_delay]) AS old_number,
           unnest([NULL, NULL, NULL, NULL, NULL, u.dep_delay, u.arr_delay]) AS new_number
    FROM (SELECT DISTINCT * FROM flights) f JOIN latest u USING (flight_id)
)
SELECT * FROM sides
WHERE (new_text IS NOT NULL AND new_text IS DISTINCT FROM old_text)
   OR (new_number IS NOT NULL AND new_number IS DISTINCT FROM old_number)
