SELECT dst AS user_id, count(*) AS older_followers,
       avg(DATE '2025-01-01' - follower.birth_date) AS mean_age_days
FROM (SELECT DISTINCT src, dst FROM followers)
JOIN travelers follower ON follower.user_id = src
JOIN travelers followed ON followed.user_id = dst
WHERE follower.birth_date < followed.birth_date
GROUP BY dst
