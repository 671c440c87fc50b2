SELECT id, grown.fetch_at, author_id, community_id, is_new, comments, commenters
FROM (
    WITH raw_posts AS (SELECT * FROM ingest_posts), raw_comments AS (SELECT * FROM ingest_comments)
    SELECT * FROM ({{ready_discussions}})
) grown
JOIN ingest_posts stored ON stored.post_id = grown.id
