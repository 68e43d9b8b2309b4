SELECT unnest(['file', 'message']) AS medium, flight_id, flight_date, carrier, sched_dep,
       arr_delay, cancelled
FROM (SELECT DISTINCT * FROM flights)
