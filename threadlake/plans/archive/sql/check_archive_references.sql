WITH loose (kind, missing_id, id) AS (
    SELECT 'post_author', p.author_id, p.id
    FROM archive_posts p ANTI JOIN archive_post_authors t ON t.id = p.author_id
    UNION ALL
    SELECT 'post_community', p.community_id, p.id
    FROM archive_posts p ANTI JOIN archive_communities t ON t.id = p.community_id
    UNION ALL
    SELECT 'comment_post', c.post_id, c.id
    FROM current_comments c ANTI JOIN archive_posts t ON t.id = c.post_id
    UNION ALL
    SELECT 'comment_parent', c.parent_id, c.id
    FROM current_comments c ANTI JOIN archive_comments t ON t.id = c.parent_id
    WHERE c.parent_id IS NOT NULL
    UNION ALL
    SELECT 'comment_author', c.author_id, c.id
    FROM current_comments c ANTI JOIN archive_comment_authors t ON t.id = c.author_id
)
SELECT kind, missing_id, count(*) AS referrers, min(id) AS example_id FROM loose GROUP BY ALL
