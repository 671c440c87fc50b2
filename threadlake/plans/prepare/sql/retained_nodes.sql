SELECT n.*
FROM windowed_nodes n
ANTI JOIN latest_comment_authors a ON a.author.id = n.author_id AND a.author_deleted
