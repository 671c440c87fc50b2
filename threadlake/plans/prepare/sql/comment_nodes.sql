-- Every comment object of every stored tree, at any depth.
WITH RECURSIVE objects AS (
    SELECT
        comment_id AS root_id, post_id AS root_post_id, fetch_at,
        '0' AS path, 0 AS level, NULL::VARCHAR AS parent_path, raw_data::JSON AS doc
    FROM raw_comments
    UNION ALL
    SELECT *
    FROM (
        SELECT
            root_id, root_post_id, fetch_at,
            path || '.' || (generate_subscripts(doc -> '$.replies[*]', 1) - 1), level + 1, path,
            unnest(doc -> '$.replies[*]') AS reply
        FROM objects
    )
    WHERE json_type(reply) = 'OBJECT'
)
SELECT * FROM ({{typed_objects}})
