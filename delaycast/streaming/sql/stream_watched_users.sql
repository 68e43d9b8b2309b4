SELECT view_id, received_at, user_id, handle, url
FROM page_views JOIN travelers USING (user_id)
WHERE watched
