WITH items AS (
    UNPIVOT (SELECT carrier, origin, tail_num, origin || '-' || dest AS route
             FROM (SELECT DISTINCT * FROM flights))
    ON carrier, origin, tail_num, route INTO NAME field VALUE item
)
SELECT field, item, count(*) AS flights
FROM items
GROUP BY field, item
QUALIFY 100 * count(*) > sum(count(*)) OVER (PARTITION BY field)
