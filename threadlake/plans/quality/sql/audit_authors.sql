SELECT
    'posts' AS kind,
    (SELECT count(*) FROM latest_post_authors WHERE author_deleted) AS deleted_authors,
    (SELECT count(*) FROM ready_post_authors) AS retained_authors,
    (SELECT count(*) FROM wrapped_posts WHERE NOT flagged) - count(*) AS excluded_rows,
    count(*) AS retained_rows
FROM ready_posts
UNION ALL
SELECT
    'comments',
    (SELECT count(*) FROM latest_comment_authors WHERE author_deleted),
    (SELECT count(*) FROM ready_comment_authors),
    (SELECT count(*) FROM windowed_nodes) - count(*),
    count(*)
FROM ready_comments
