SELECT 'posts' AS kind, id AS author_id, fetch_at FROM ready_post_authors
UNION ALL
SELECT 'comments', id, fetch_at FROM ready_comment_authors
