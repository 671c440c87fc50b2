SELECT id, community_id, community_name, community_display_name FROM wrapped_posts
