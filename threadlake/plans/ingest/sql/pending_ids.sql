SELECT 'post_fetched' AS status_column, post_id FROM fetch_status WHERE post_fetched = 0
UNION ALL
SELECT 'comment_fetched', post_id FROM fetch_status WHERE comment_fetched = 0
