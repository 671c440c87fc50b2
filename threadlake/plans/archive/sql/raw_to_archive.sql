WITH posters AS (SELECT author_id FROM deleted_authors WHERE kind = 'posts'),
commenters AS (SELECT author_id FROM deleted_authors WHERE kind = 'comments'),
gone_posts AS (
    SELECT id FROM archive_upsert_posts WHERE action = 'deleted' OR author_id IN (FROM posters)
)
SELECT
    'archive_posts' AS table_name, id, if(action = 'kept', 'archive', 'ready') AS source, fetch_at,
    author_id, NULL::VARCHAR AS post_id, community_id
FROM archive_upsert_posts ANTI JOIN gone_posts USING (id)
UNION ALL
SELECT 'archive_comments', id, source, fetch_at, author_id, post_id, NULL
FROM archive_merge_comments c
ANTI JOIN commenters USING (author_id)
ANTI JOIN gone_posts g ON g.id = c.post_id
UNION ALL
SELECT table_name, id, if(action = 'kept', 'archive', 'ready'), fetch_at, NULL, NULL, NULL
FROM archive_upsert_dimensions
WHERE NOT (table_name = 'archive_post_authors' AND id IN (FROM posters))
    AND NOT (table_name = 'archive_comment_authors' AND id IN (FROM commenters))
