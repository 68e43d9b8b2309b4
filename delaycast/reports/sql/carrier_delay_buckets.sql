SELECT carrier,
       CASE WHEN arr_delay < -15 THEN 0 WHEN arr_delay < 0 THEN 1
            WHEN arr_delay < 30 THEN 2 WHEN arr_delay >= 30 THEN 3 END AS bucket,
       count(*) AS flights, count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS share
FROM (SELECT DISTINCT * FROM flights)
WHERE arr_delay IS NULL OR NOT isnan(arr_delay)
GROUP BY carrier, bucket
