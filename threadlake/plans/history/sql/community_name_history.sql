WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY community_id ORDER BY fetch_at DESC, id) AS age
    FROM wrapped_posts
    WHERE community_id IS NOT NULL
)
SELECT
    community_id,
    community_name AS name,
    community_display_name AS display_name,
    count(*) AS posts,
    min(fetch_at) AS first_seen,
    max(fetch_at) AS last_seen,
    min(age) = 1 AS is_current
FROM ranked
GROUP BY ALL
