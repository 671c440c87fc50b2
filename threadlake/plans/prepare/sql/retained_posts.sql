SELECT p.*
FROM wrapped_posts p
ANTI JOIN latest_post_authors a ON a.author.id = p.author_id AND a.author_deleted
WHERE NOT flagged
