WITH RECURSIVE links AS (
    SELECT src, dst FROM followers UNION SELECT dst, src FROM followers
), labels (id, component) USING KEY (id) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels changed
    JOIN links ON src = changed.id
    JOIN recurring.labels known ON known.id = dst
    WHERE changed.component < known.component
    GROUP BY dst
)
SELECT user_id, handle, component FROM travelers JOIN labels ON id = user_id
