SELECT
    id, fetch_at, author_id, created_at, title, content, url, upvotes, downvotes, comment_count,
    community_id, community_name, community_display_name
FROM retained_posts
