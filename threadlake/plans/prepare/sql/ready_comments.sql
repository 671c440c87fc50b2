SELECT id, fetch_at, post_id, parent_id, author_id, created_at, content, upvotes, downvotes
FROM retained_nodes
