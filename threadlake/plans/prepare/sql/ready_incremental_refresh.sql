WITH earlier_posts AS (SELECT * FROM raw_posts WHERE fetch_at < '2025-03-14 00:00:00Z'),
earlier_trees AS (SELECT * FROM raw_comments WHERE fetch_at < '2025-03-14 00:00:00Z'),
old_state AS (
    WITH raw_posts AS (SELECT * FROM earlier_posts), raw_comments AS (SELECT * FROM earlier_trees)
    SELECT table_name, id, count(*) AS n, max(fetch_at) AS latest FROM ({{ready_rows}}) GROUP BY ALL
),
new_state AS (
    SELECT table_name, id, count(*) AS n, max(fetch_at) AS latest FROM ready_rows GROUP BY ALL
)
SELECT
    table_name,
    id,
    CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(a.n, 0) AS rows_before,
    coalesce(b.n, 0) AS rows_after,
    a.latest AS fetch_before,
    b.latest AS fetch_after
FROM old_state a
FULL JOIN new_state b USING (table_name, id)
WHERE id IS NOT NULL AND (rows_before <> rows_after OR fetch_before <> fetch_after)
