SELECT id AS post_id, fetch_at, author.* FROM wrapped_posts
