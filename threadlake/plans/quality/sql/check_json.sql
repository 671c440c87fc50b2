WITH stored AS (
    SELECT 'raw_posts' AS table_name, post_id AS row_id, raw_data AS body FROM raw_posts
    UNION ALL
    SELECT 'raw_comments', comment_id, raw_data FROM raw_comments
), invalid AS (
    SELECT * FROM stored WHERE body IS NULL OR NOT json_valid(body)
    UNION ALL
    SELECT 'api_responses', response_id::VARCHAR, body FROM judged_responses WHERE NOT is_json
)
SELECT
    table_name,
    row_id,
    if(body IS NULL, 'not_text', 'malformed') AS problem,
    replace(left(body, 120), chr(10), ' ') AS preview
FROM invalid
