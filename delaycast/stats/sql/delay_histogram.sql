WITH long AS (
    SELECT unnest(['dep_delay', 'arr_delay', 'distance']) AS field,
           unnest([dep_delay, arr_delay, distance]) AS raw
    FROM (SELECT DISTINCT * FROM flights)
), cleaned AS (
    SELECT *, if(isfinite(raw), raw, NULL) AS x FROM long
), bins AS (
    SELECT *, unnest(range(if(hi > lo, 10, 1))) AS bin_index
    FROM (SELECT field, min(x) AS lo, max(x) AS hi FROM cleaned GROUP BY field)
)
SELECT field, bin_index, lo + bin_index * (hi - lo) / 10 AS low_edge,
       lo + (bin_index + 1) * (hi - lo) / 10 AS high_edge,
       count(*) FILTER (hi = lo OR least(floor(10 * (x - lo) / (hi - lo)), 9) = bin_index) AS flights
FROM bins JOIN cleaned USING (field)
WHERE x IS NOT NULL
GROUP BY field, bin_index, lo, hi
