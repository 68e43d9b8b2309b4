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
)
SELECT flight_id,
       coalesce(u.flight_date, f.flight_date) AS flight_date,
       coalesce(u.carrier, f.carrier) AS carrier,
       coalesce(u.origin, f.origin) AS origin,
       coalesce(u.dest, f.dest) AS dest,
       coalesce(u.tail_num, f.tail_num) AS tail_num,
       coalesce(u.dep_delay, f.dep_delay) AS dep_delay,
       coalesce(u.arr_delay, f.arr_delay) AS arr_delay,
       CASE WHEN f.flight_id IS NULL THEN 'inserted'
            WHEN u.flight_id IS NULL THEN 'kept' ELSE 'patched' END AS change_kind
FROM (SELECT DISTINCT * FROM flights) f FULL JOIN latest u USING (flight_id)
