WITH dated AS (
    SELECT DISTINCT * FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL
), grid AS (
    SELECT origin, unnest((SELECT list(DISTINCT flight_date) FROM dated)) AS flight_date
    FROM (SELECT DISTINCT origin FROM dated)
), days AS (
    SELECT origin, flight_date, count(flight_id) AS flights,
           avg(dep_delay) FILTER (isfinite(dep_delay)) AS mean_delay
    FROM grid LEFT JOIN dated USING (origin, flight_date)
    GROUP BY origin, flight_date
), filled AS (
    SELECT *, coalesce(
        last_value(mean_delay IGNORE NULLS) OVER (PARTITION BY origin ORDER BY flight_date),
        last_value(mean_delay IGNORE NULLS) OVER (PARTITION BY origin ORDER BY flight_date DESC)
    ) AS filled_delay
    FROM days
)
SELECT *,
       if(count(filled_delay) OVER recent = 7, avg(filled_delay) OVER recent, NULL) AS rolling_mean,
       if(count(filled_delay) OVER recent = 7, max(filled_delay) OVER recent, NULL) AS rolling_max,
       sum(flights) OVER (in_order RANGE INTERVAL 29 DAY PRECEDING)::BIGINT AS flights_30d,
       sum(flights) OVER (in_order ROWS UNBOUNDED PRECEDING)::BIGINT AS flights_to_date
FROM filled
WINDOW in_order AS (PARTITION BY origin ORDER BY flight_date),
       recent AS (PARTITION BY origin ORDER BY flight_date ROWS 6 PRECEDING)
