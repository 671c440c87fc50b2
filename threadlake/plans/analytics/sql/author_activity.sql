WITH latest AS (
    SELECT id AS author_id, name, karma
    FROM (
        SELECT *, 1 AS choice FROM archive_post_authors
        UNION ALL
        SELECT *, 2 FROM archive_comment_authors
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC, choice) = 1
)
SELECT
    author_id, name, karma,
    count(*) FILTER (is_post) AS posts,
    count(*) FILTER (NOT is_post) AS comments,
    coalesce(sum(score), 0)::BIGINT AS score,
    count(DISTINCT day) AS active_days,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM latest
FULL JOIN all_activities USING (author_id)
WHERE author_id IS NOT NULL
GROUP BY ALL
