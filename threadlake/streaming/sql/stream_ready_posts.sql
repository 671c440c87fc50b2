SELECT id, fetch_at, author_id, created_at, title, community_id FROM ready_posts
