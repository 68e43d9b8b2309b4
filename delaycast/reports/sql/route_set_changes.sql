WITH months AS (
    SELECT carrier, date_trunc('month', flight_date)::DATE AS month_start, origin, dest,
           count(DISTINCT flight_id) AS n
    FROM flights
    WHERE flight_date IS NOT NULL AND carrier || origin || dest IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months
), compared AS (
    SELECT carrier, month_start, coalesce(months.n, 0) AS a, coalesce(earlier.n, 0) AS b
    FROM months FULL JOIN earlier USING (carrier, month_start, origin, dest)
)
SELECT carrier, month_start, count(*) FILTER (a > 0 AND b > 0) AS kept_routes,
       count(*) FILTER (b = 0) AS added_routes, count(*) FILTER (a = 0) AS dropped_routes,
       count(*) AS all_routes, sum(least(a, b))::BIGINT AS kept_flights,
       sum(greatest(a - b, 0))::BIGINT AS added_flights,
       sum(greatest(b - a, 0))::BIGINT AS dropped_flights
FROM compared
GROUP BY carrier, month_start
HAVING sum(a) > 0
