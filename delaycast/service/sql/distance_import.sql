SELECT origin, dest, min(distance) AS distance, count(*) AS source_rows
FROM route_distances
WHERE origin IS NOT NULL AND dest IS NOT NULL AND isfinite(distance)
GROUP BY origin, dest
