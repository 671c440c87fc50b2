WITH taken AS (
    SELECT
        id, if(a.id IS NULL, 'inserted', 'updated') AS action, r.fetch_at, r.author_id,
        r.created AS created_at, r.title, r.upvotes, r.comment_count, r.community_id
    FROM retained_posts r
    LEFT JOIN archive_posts a USING (id)
    WHERE a.id IS NULL OR r.fetch_at > a.fetch_at
)
SELECT * FROM taken
UNION ALL
SELECT
    id, if(w.flagged AND w.fetch_at > a.fetch_at, 'deleted', 'kept'), a.fetch_at, a.author_id,
    a.created_at, a.title, a.upvotes, a.comment_count, a.community_id
FROM archive_posts a
LEFT JOIN wrapped_posts w USING (id)
WHERE id NOT IN (SELECT id FROM taken)
