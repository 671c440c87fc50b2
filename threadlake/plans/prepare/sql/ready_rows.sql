-- The ID and fetch time of every row of the five ready tables.
SELECT 'posts' AS table_name, id, fetch_at FROM ready_posts
UNION ALL SELECT 'post_authors', id, fetch_at FROM ready_post_authors
UNION ALL SELECT 'post_communities', id, fetch_at FROM ready_communities
UNION ALL SELECT 'comments', id, fetch_at FROM ready_comments
UNION ALL SELECT 'comment_authors', id, fetch_at FROM ready_comment_authors
