-- Posts and current comments, each with the community of its post.
WITH both_kinds AS (
    SELECT true AS is_post, id AS post_id, author_id, created_at, upvotes, downvotes, community_id
    FROM archive_posts
    UNION ALL
    SELECT false, c.post_id, c.author_id, c.created_at, c.upvotes, c.downvotes, p.community_id
    FROM current_comments c
    LEFT JOIN archive_posts p ON p.id = c.post_id
)
SELECT
    *,
    coalesce(upvotes, 0) - coalesce(downvotes, 0) AS score,
    timezone('UTC', created_at)::DATE AS day,
    date_trunc('week', timezone('UTC', created_at))::DATE AS week
FROM both_kinds
