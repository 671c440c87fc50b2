SELECT
    'posts' AS kind, author.id AS author_id, fetch_at, author.deleted_at,
    (
        SELECT count(*) FROM wrapped_posts p WHERE p.author_id = a.author.id AND NOT p.flagged
    ) AS rows_removed,
    EXISTS (SELECT * FROM ready_comment_authors o WHERE o.id = a.author.id) AS kept_elsewhere
FROM latest_post_authors a
WHERE author_deleted AND author.id IS NOT NULL
UNION ALL
SELECT
    'comments', author.id, fetch_at, author.deleted_at,
    (SELECT count(*) FROM windowed_nodes n WHERE n.author_id = a.author.id),
    EXISTS (SELECT * FROM ready_post_authors o WHERE o.id = a.author.id)
FROM latest_comment_authors a
WHERE author_deleted AND author.id IS NOT NULL
