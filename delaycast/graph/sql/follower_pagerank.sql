WITH RECURSIVE edges AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM (SELECT DISTINCT src, dst FROM followers)
), vertices AS (
    SELECT src AS id FROM followers UNION SELECT dst FROM followers
), links AS (
    SELECT * FROM edges UNION ALL SELECT id, id, 0 FROM vertices
), scores (step, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM vertices
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links ON id = src
    WHERE step < 10
    GROUP BY step, dst
)
SELECT id AS user_id, score FROM scores WHERE step = 10
