SELECT
    root_id, path, level, fetch_at,
    id, post_id, parent_id, author_id, created_at, content, collapsed
FROM comment_nodes
WHERE level <= 10
