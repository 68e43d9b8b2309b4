SELECT origin,
       count(*) FILTER (dayname(flight_date) = 'Sunday') AS sunday,
       count(*) FILTER (dayname(flight_date) = 'Monday') AS monday,
       count(*) FILTER (dayname(flight_date) = 'Tuesday') AS tuesday,
       count(*) FILTER (dayname(flight_date) = 'Wednesday') AS wednesday,
       count(*) FILTER (dayname(flight_date) = 'Thursday') AS thursday,
       count(*) FILTER (dayname(flight_date) = 'Friday') AS friday,
       count(*) FILTER (dayname(flight_date) = 'Saturday') AS saturday
FROM (SELECT DISTINCT * FROM flights)
WHERE flight_date IS NOT NULL
GROUP BY origin
