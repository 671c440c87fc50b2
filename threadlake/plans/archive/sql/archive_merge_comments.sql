WITH candidates AS (
    SELECT
        id, 'archive' AS source, fetch_at,
        post_id, parent_id, author_id, created_at, content, upvotes
    FROM archive_comments
    UNION ALL
    SELECT id, 'ready', fetch_at, post_id, parent_id, author_id, created, content, upvotes
    FROM retained_nodes
)
SELECT
    id, source, count(*) OVER (PARTITION BY id) AS copies, fetch_at, post_id, author_id,
    timezone('UTC', created_at)::DATE AS created_day, upvotes
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetch_at DESC, source, post_id, parent_id, author_id, created_at, content, upvotes
) = 1
