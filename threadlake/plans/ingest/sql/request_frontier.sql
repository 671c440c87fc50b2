WITH wanted AS (
    SELECT 'post' AS kind, post_id, NULL AS page_cursor, 'posts/' || post_id AS path
    FROM seed_ledger
    WHERE post_fetched = 0 AND post_id NOT IN (SELECT post_id FROM resolve_posts)
    UNION ALL
    SELECT
        'comments', post_id, if(status = 'broken', last_cursor, open_cursor) AS cursor,
        'posts/' || post_id || '/comments' || coalesce('/?cursor=' || cursor, '')
    FROM resolve_pages
    WHERE status IN ('waiting', 'broken')
)
SELECT *, (
    SELECT count(DISTINCT response_id)
    FROM api_responses r
    WHERE r.kind = w.kind AND r.post_id = w.post_id
        AND r.page_cursor IS NOT DISTINCT FROM w.page_cursor
) AS attempts
FROM wanted w
