WITH pairs AS (
    SELECT
        p.id AS post_id, c.id, c.parent_id, c.author_id, p.author_id AS poster,
        (epoch_us(c.created_at) - epoch_us(p.created_at)) / 1e6 AS delay
    FROM archive_posts p
    LEFT JOIN current_comments c ON c.post_id = p.id
)
SELECT
    post_id,
    count(id) AS comments,
    count(id) FILTER (parent_id IS NULL) AS top_level,
    count(DISTINCT author_id) AS commenters,
    coalesce(bool_or(author_id = poster), false) AS author_replied,
    min(delay) FILTER (delay >= 0) AS first_delay,
    median(delay) FILTER (delay >= 0) AS median_delay
FROM pairs
GROUP BY ALL
