SELECT 'posts' AS table_name, post_id AS row_id, fetch_at FROM ingest_posts
UNION ALL BY NAME
SELECT 'comments' AS table_name, comment_id AS row_id, fetch_at FROM ingest_comments
UNION ALL BY NAME
SELECT 'fetch_status' AS table_name, post_id AS row_id, post_fetched, comment_fetched
FROM ingest_round
