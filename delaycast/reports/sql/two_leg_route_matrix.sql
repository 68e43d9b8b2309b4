WITH routes AS (
    SELECT origin, dest, count(DISTINCT flight_id) AS n
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
), chains AS (
    SELECT a.origin, b.dest, sum(a.n * b.n)::BIGINT AS n
    FROM routes a JOIN routes b ON a.dest = b.origin GROUP BY ALL
), back AS (
    SELECT dest AS origin, origin AS dest, n FROM routes
)
SELECT origin, dest, coalesce(chains.n, 0) AS two_leg,
       coalesce(routes.n, 0) + coalesce(back.n, 0) AS both_ways,
       coalesce(routes.n, 0) - coalesce(back.n, 0) AS imbalance
FROM routes FULL JOIN back USING (origin, dest) FULL JOIN chains USING (origin, dest)
