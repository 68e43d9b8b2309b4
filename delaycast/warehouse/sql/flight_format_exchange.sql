SELECT file_format, carrier, count(*) AS reports, count(*) - count(tail_num) AS null_tails,
       count(*) FILTER (isnan(arr_delay)) AS nan_delays,
       count(*) FILTER (cancelled) AS cancellations,
       sum(arr_delay) FILTER (isfinite(arr_delay)) AS arr_delay_sum,
       max(sched_dep) AS last_departure
FROM (SELECT *, unnest(['parquet', 'orc', 'json', 'csv']) AS file_format FROM flights)
GROUP BY file_format, carrier
