SELECT
    p.id, p.fetch_at, p.author_id, p.community_id,
    count(c.id) AS comments,
    count(DISTINCT c.author_id) AS commenters
FROM ready_posts p
LEFT JOIN ready_comments c ON c.post_id = p.id
GROUP BY ALL
