SELECT flight_date, count(*) AS reports,
       avg(dep_delay) FILTER (isfinite(dep_delay)) AS mean_dep_delay,
       avg(arr_delay) FILTER (isfinite(arr_delay)) AS mean_arr_delay,
       count(*) FILTER (dest = 'QXH') AS dest_reports,
       avg(dep_delay) FILTER (dest = 'QXH' AND isfinite(dep_delay)) AS dest_mean_dep_delay,
       avg(arr_delay) FILTER (dest = 'QXH' AND isfinite(arr_delay)) AS dest_mean_arr_delay
FROM flights
GROUP BY flight_date
