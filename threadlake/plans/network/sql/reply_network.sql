WITH edges AS (
    SELECT
        c.author_id AS source,
        if(c.parent_id IS NULL, post.author_id, parent.author_id) AS target,
        count(*) AS replies,
        min(c.created_at) AS first_at,
        max(c.created_at) AS last_at
    FROM current_comments c
    LEFT JOIN current_comments parent ON parent.id = c.parent_id
    LEFT JOIN archive_posts post ON post.id = c.post_id
    WHERE source <> target
    GROUP BY ALL
)
SELECT
    e.source, e.target, e.replies, coalesce(back.replies, 0) AS replies_back, e.first_at, e.last_at
FROM edges e
LEFT JOIN edges back ON back.source = e.target AND back.target = e.source
