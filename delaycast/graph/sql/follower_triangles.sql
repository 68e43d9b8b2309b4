WITH links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM followers WHERE src <> dst
), corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS corner
    FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
), vertices AS (
    SELECT src AS user_id FROM followers UNION SELECT dst FROM followers
)
SELECT user_id, handle, count(corner) AS triangles
FROM vertices LEFT JOIN travelers USING (user_id) LEFT JOIN corners ON corner = user_id
GROUP BY user_id, handle
