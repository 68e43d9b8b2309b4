WITH flown AS (
    SELECT origin, dest, count(DISTINCT flight_id) AS n,
           list(DISTINCT carrier ORDER BY carrier) FILTER (carrier IS NOT NULL) AS carriers
    FROM flights GROUP BY origin, dest
), listed AS (
    SELECT origin, dest, count(*) AS n,
           list(DISTINCT distance ORDER BY distance) FILTER (isfinite(distance)) AS distances
    FROM route_distances GROUP BY origin, dest
)
SELECT origin, dest,
       CASE WHEN flown.n IS NULL THEN 'listed_only'
            WHEN listed.n IS NULL THEN 'flown_only' ELSE 'both' END AS coverage,
       coalesce(flown.n, 0) AS flights, coalesce(listed.n, 0) AS listed_rows,
       coalesce(carriers, []) AS carriers, coalesce(distances, []) AS distances
FROM flown FULL JOIN listed USING (origin, dest)
WHERE origin IS NOT NULL AND dest IS NOT NULL
