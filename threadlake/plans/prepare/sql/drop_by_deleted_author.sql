SELECT 'posts' AS kind, id, author_id FROM ready_posts
UNION ALL
SELECT 'comments', id, author_id FROM ready_comments
