SELECT fetch_at, author, author_deleted
FROM wrapped_posts
WHERE NOT flagged
QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY fetch_at DESC, id) = 1
