SELECT
    community_id,
    timezone('UTC', date_trunc('hour', timezone('UTC', c.created_at))) AS hour_start,
    count(DISTINCT c.id) AS comments,
    count(DISTINCT c.author_id) AS commenters
FROM archive_comments c
JOIN archive_posts p ON p.id = c.post_id
WHERE community_id IS NOT NULL AND c.created_at IS NOT NULL
GROUP BY ALL
