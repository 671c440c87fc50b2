SELECT fetch_at, author.* FROM latest_post_authors WHERE NOT author_deleted
