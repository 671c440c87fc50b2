WITH entities AS (
    SELECT 'post' AS entity, fetch_at, doc FROM wrapped_posts
    UNION ALL SELECT 'post_author', fetch_at, doc -> '$.author' FROM wrapped_posts
    UNION ALL SELECT 'community', fetch_at, doc -> '$.community' FROM wrapped_posts
    UNION ALL SELECT 'comment', fetch_at, doc FROM comment_nodes WHERE level <= 5
    UNION ALL
    SELECT 'comment_author', fetch_at, doc -> '$.author' FROM comment_nodes WHERE level <= 5
), keys AS (
    SELECT entity, fetch_at, unnest(json_keys(doc)) AS key_name, unnest(json_type(doc, '$.*')) AS t
    FROM entities
    WHERE json_type(doc) = 'OBJECT'
), typed AS (
    SELECT *, CASE
        WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN t = 'VARCHAR' THEN 'string'
        WHEN t <> 'NULL' THEN lower(t)
    END AS kind
    FROM keys
)
SELECT
    entity,
    key_name,
    count(*) AS occurrences,
    count(*) - count(kind) AS null_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    min(fetch_at) AS first_seen,
    max(fetch_at) AS last_seen
FROM typed
GROUP BY ALL
