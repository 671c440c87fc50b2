SELECT fetch_at, author.* FROM latest_comment_authors WHERE NOT author_deleted
