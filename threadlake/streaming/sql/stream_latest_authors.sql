SELECT
    author.id, fetch_at, author.name, author.karma,
    author_deleted AS deleted,
    count(*) OVER (PARTITION BY author.id) AS sightings
FROM comment_nodes n
WHERE level <= 5 AND NOT flagged AND n.id IS NOT NULL AND author.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY fetch_at DESC, n.id, root_id, path) = 1
