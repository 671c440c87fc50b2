WITH settings AS (
    SELECT max_depth, unnest([1, 6, 24, 48, 168]) AS window_hours
    FROM (SELECT unnest([0, 1, 2, 5, 10]) AS max_depth)
), windowed AS (
    SELECT
        max_depth, window_hours, n.id, n.root_id, n.path, n.fetch_at, n.post_id, n.author_id,
        n.author.id AS embedded_id, n.author_deleted
    FROM settings
    JOIN comment_nodes n ON n.level <= max_depth
    LEFT JOIN retained_posts p ON p.id = n.post_id
    WHERE NOT n.flagged AND n.id IS NOT NULL
    QUALIFY
        bool_or(epoch_us(n.created) - epoch_us(p.created) BETWEEN 0 AND window_hours * 3600000000)
        OVER (PARTITION BY max_depth, window_hours, n.id)
), deleted AS (
    SELECT max_depth, window_hours, embedded_id AS author_id
    FROM windowed
    QUALIFY author_deleted AND row_number() OVER (
        PARTITION BY max_depth, window_hours, embedded_id ORDER BY fetch_at DESC, id, root_id, path
    ) = 1
), kept AS (
    SELECT * FROM windowed ANTI JOIN deleted USING (max_depth, window_hours, author_id)
)
SELECT
    max_depth,
    window_hours,
    count(id) AS comments,
    count(DISTINCT post_id) AS posts,
    count(DISTINCT author_id) AS authors
FROM settings
LEFT JOIN kept USING (max_depth, window_hours)
GROUP BY ALL
