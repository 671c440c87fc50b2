-- Each response once, with its parsed body and its fault, if any.
-- DuckDB also accepts NaN, Infinity and trailing commas, which are not standard JSON.
WITH checked AS (
    SELECT DISTINCT
        *,
        coalesce(json_valid(body), false) AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) AS is_json
    FROM api_responses
), parsed AS (
    SELECT
        *,
        if(is_json AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc,
        ['null', 'false', '0', '0.0', '-0', '-0.0', '""', '[]', '{}'] AS falsy
    FROM checked
), keyed AS (
    SELECT
        *,
        if(json_exists(doc, '$.post'), doc -> '$.post.id', doc -> '$.id') AS key,
        doc -> '$.next_cursor' AS cursor,
        coalesce(NOT list_contains(falsy, (doc -> '$.has_more')::VARCHAR), false) AS has_more
    FROM parsed
)
SELECT
    * EXCLUDE (key, cursor),
    if(kind = 'post' AND NOT list_contains(falsy, key::VARCHAR), key ->> '$', NULL) AS post_key,
    if(has_more AND NOT list_contains(falsy, cursor::VARCHAR), cursor ->> '$', NULL) AS next_cursor,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN kind = 'post' AND post_key IS NULL THEN 'no_post_id'
        WHEN kind = 'comments' AND has_more AND next_cursor IS NULL THEN 'no_cursor'
    END AS reason
FROM keyed
