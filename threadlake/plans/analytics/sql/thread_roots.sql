WITH RECURSIVE descent AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphaned') AS status, [id] AS line
    FROM current_comments
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM current_comments)
    UNION ALL
    SELECT c.id, status, list_append(line, c.id)
    FROM descent
    JOIN current_comments c ON c.parent_id = descent.id
), sizes AS (
    SELECT id, count(*) - 1 AS descendants FROM (SELECT unnest(line) AS id FROM descent) GROUP BY id
)
SELECT
    id, coalesce(status, 'cycle') AS status, line[1] AS top_id, len(line)::INT - 1 AS depth,
    descendants
FROM current_comments
LEFT JOIN descent USING (id)
LEFT JOIN sizes USING (id)
