WITH corrected AS (
    SELECT flight_id, count(DISTINCT update_id) AS n, min(issued_at) AS first_issued
    FROM flight_updates GROUP BY flight_id
)
SELECT carrier, count(*) AS corrected_flights, sum(n)::BIGINT AS corrections,
       avg((epoch_us(first_issued) - epoch_us(sched_arr)) / 3600e6) AS mean_lag_hours
FROM (SELECT DISTINCT * FROM flights) JOIN corrected USING (flight_id)
GROUP BY carrier
