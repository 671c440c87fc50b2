WITH posters AS (SELECT author_id FROM deleted_authors WHERE kind = 'posts'),
commenters AS (SELECT author_id FROM deleted_authors WHERE kind = 'comments'),
gone_posts AS (SELECT id FROM archive_posts SEMI JOIN posters USING (author_id))
SELECT 'archive_posts' AS table_name, id, 'author' AS reason, 1 AS rows_removed FROM gone_posts
UNION ALL
SELECT 'archive_post_authors', id, 'author', 1 FROM archive_post_authors WHERE id IN (FROM posters)
UNION ALL
SELECT 'archive_comment_authors', id, 'author', 1
FROM archive_comment_authors
WHERE id IN (FROM commenters)
UNION ALL
SELECT
    'archive_comments', id, if(author_id IN (FROM commenters), 'author', 'post'),
    (SELECT count(*) FROM archive_comments a WHERE a.id = c.id)
FROM current_comments c
WHERE author_id IN (FROM commenters) OR post_id IN (FROM gone_posts)
