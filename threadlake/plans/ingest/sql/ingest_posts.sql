WITH stored AS (
    SELECT post_id, fetch_at, raw_data, false AS is_new FROM raw_posts
    UNION ALL
    SELECT post_key, fetch_at, body, true
    FROM judged_responses
    WHERE response_id IN (SELECT response_id FROM resolve_posts)
        AND post_key NOT IN (SELECT post_id FROM raw_posts)
    QUALIFY row_number() OVER (PARTITION BY post_key ORDER BY fetch_at, response_id) = 1
), titled AS (
    SELECT *, raw_data -> if(json_exists(raw_data, '$.post'), '$.post.title', '$.title') AS value
    FROM stored
)
SELECT
    post_id, fetch_at, raw_data,
    if(json_type(value) IN ('OBJECT', 'ARRAY'), NULL, value ->> '$') AS title,
    is_new
FROM titled
