SELECT
    'posts' AS table_name, post_id AS row_id, post_id, fetch_at,
    strlen(raw_data)::INT AS payload_bytes
FROM raw_posts
UNION ALL
SELECT 'comments', comment_id, post_id, fetch_at, strlen(raw_data)::INT FROM raw_comments
