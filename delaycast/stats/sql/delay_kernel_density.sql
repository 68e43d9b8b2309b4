WITH counts AS (
    SELECT carrier, arr_delay, count(DISTINCT flight_id) AS n
    FROM flights WHERE carrier IS NOT NULL AND isfinite(arr_delay) GROUP BY ALL
), densities AS (
    SELECT carrier, delay_minutes,
           sum(n * exp(-pow(delay_minutes - arr_delay, 2) / 18)) / sum(n) / sqrt(18 * pi()) AS d
    FROM (SELECT *, unnest(range(-60, 181)) AS delay_minutes FROM counts)
    GROUP BY carrier, delay_minutes
)
SELECT carrier, delay_minutes, if(d <= 1e-9, 0, d) AS density FROM densities
