-- Every embedded author with an ID, on any post or on any comment down to level 5.
SELECT fetch_at, id, NULL AS root_id, NULL AS path, author, author_deleted
FROM wrapped_posts
WHERE author.id IS NOT NULL
UNION ALL
SELECT fetch_at, id, root_id, path, author, author_deleted
FROM comment_nodes
WHERE level <= 5 AND author.id IS NOT NULL
