WITH flags AS (
    SELECT 'posts' AS kind, doc, is_deleted, flagged FROM wrapped_posts
    UNION ALL
    SELECT 'comments', doc, is_deleted, flagged FROM comment_nodes WHERE level <= 5
), typed AS (
    SELECT *, json_type(doc, '$.is_deleted') AS t, CASE
        WHEN t = 'BOOLEAN' THEN 'boolean'
        WHEN t = 'VARCHAR' THEN 'string'
        WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE 'none'
    END AS json_type
    FROM flags
)
SELECT
    kind,
    json_type,
    coalesce(is_deleted, '') AS flag_value,
    count(*) FILTER (flagged) AS excluded,
    count(*) FILTER (NOT flagged) AS retained,
    bool_or(if(json_type = 'number', trunc(is_deleted::DOUBLE) <> 0, flagged)) AS deleted_if_typed
FROM typed
GROUP BY ALL
