WITH ends AS (
    SELECT unnest([src, dst]) AS id, 1 AS counted FROM followers
    UNION ALL
    SELECT user_id, NULL FROM travelers
)
SELECT degree, count(*) AS vertices
FROM (SELECT count(counted) AS degree FROM ends GROUP BY id)
GROUP BY degree
