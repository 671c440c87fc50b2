-- The top-level comments with a truthy ID on every page.
WITH listed AS (
    SELECT
        response_id, fetch_at, falsy,
        unnest(doc -> '$.comments[*]') AS item,
        generate_subscripts(doc -> '$.comments[*]', 1)::INT - 1 AS position
    FROM judged_responses
    WHERE kind = 'comments'
)
SELECT
    response_id, position, fetch_at, item,
    item ->> '$.id' AS comment_id,
    if(json_type(item, '$.post_id') IN ('OBJECT', 'ARRAY'), NULL, item ->> '$.post_id') AS post_id
FROM listed
WHERE NOT list_contains(falsy, (item -> '$.id')::VARCHAR)
