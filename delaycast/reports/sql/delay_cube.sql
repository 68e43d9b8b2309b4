SELECT grouping(carrier, origin, month_start) AS rolled_up, carrier, origin, month_start,
       count(*) AS flights, count(DISTINCT tail_num) AS aircraft,
       avg(arr_delay) FILTER (isfinite(arr_delay)) AS mean_arr_delay,
       max(arr_delay) FILTER (isfinite(arr_delay)) AS max_arr_delay
FROM (SELECT DISTINCT *, date_trunc('month', flight_date)::DATE AS month_start FROM flights)
GROUP BY CUBE (carrier, origin, month_start)
HAVING count(*) > 0
