WITH RECURSIVE vertices AS (
    SELECT src AS id FROM followers UNION SELECT dst FROM followers
), reached (id, distance) USING KEY (id) AS (
    (SELECT id, 0::DOUBLE FROM vertices ORDER BY id <> 42, id LIMIT 1)
    UNION ALL
    SELECT dst, min(changed.distance + weight)
    FROM reached changed
    JOIN followers ON src = changed.id AND isfinite(weight) AND weight >= 0
    LEFT JOIN recurring.reached known ON known.id = dst
    WHERE changed.distance + weight < coalesce(known.distance, 'Infinity')
    GROUP BY dst
)
SELECT id AS user_id, coalesce(distance, 'Infinity') AS distance
FROM vertices LEFT JOIN reached USING (id)
