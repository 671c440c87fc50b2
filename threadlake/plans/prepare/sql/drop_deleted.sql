SELECT id, fetch_at, author_id, title FROM wrapped_posts WHERE NOT flagged
