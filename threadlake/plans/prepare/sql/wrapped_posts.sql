WITH objects AS (
    SELECT fetch_at, raw_data -> '$.post' AS doc FROM raw_posts WHERE json_type(doc) = 'OBJECT'
)
SELECT * FROM ({{typed_objects}})
