SELECT id, is_deleted, flagged AS deleted FROM wrapped_posts
