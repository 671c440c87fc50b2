WITH mentions AS (
    SELECT id AS mentioned, NULL AS comment_id FROM archive_posts
    UNION ALL
    SELECT post_id, id FROM archive_comments
), stripped AS (
    SELECT *, regexp_replace(mentioned, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS post_id
    FROM mentions
)
SELECT post_id, bool_or(comment_id IS NULL) AS has_post, count(DISTINCT comment_id) AS comments
FROM stripped
ANTI JOIN fetch_status USING (post_id)
WHERE post_id <> ''
GROUP BY ALL
