WITH operated AS (
    SELECT DISTINCT * FROM flights WHERE cancelled IS NOT TRUE
), arrivals AS (
    SELECT *, unnest([sched_arr::DATE, sched_arr::DATE + 1]) AS onward_date
    FROM operated WHERE dest IS NOT NULL AND sched_arr IS NOT NULL
)
SELECT a.flight_id, count(d.flight_id) AS connections,
       count(*) FILTER (d.carrier = a.carrier) AS same_carrier, min(d.sched_dep) AS first_departure
FROM arrivals a
LEFT JOIN operated d
  ON d.origin = a.dest AND d.sched_dep::DATE = a.onward_date AND d.flight_id <> a.flight_id
 AND d.sched_dep BETWEEN a.sched_arr + INTERVAL 45 MINUTE AND a.sched_arr + INTERVAL 180 MINUTE
GROUP BY a.flight_id
