WITH candidates AS (
    SELECT post_id, fetch_at, NULL AS response_id, 'kept' AS action, raw_data FROM raw_posts
    UNION ALL
    SELECT
        post_key, fetch_at, response_id,
        if(post_key IN (SELECT post_id FROM raw_posts), 'updated', 'inserted'), body
    FROM judged_responses
    WHERE post_key IS NOT NULL
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY fetch_at DESC, response_id DESC NULLS FIRST
) = 1
