SELECT fetch_at, author, author_deleted
FROM windowed_nodes
QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY fetch_at DESC, id, root_id, path) = 1
