-- Every post's chain, followed one page at a time.
WITH RECURSIVE best AS (
    SELECT
        post_id, page_cursor, response_id, has_more, next_cursor,
        (SELECT count(*) FROM page_offers o WHERE o.response_id = r.response_id)::INT AS offered
    FROM judged_responses r
    WHERE kind = 'comments' AND doc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id, page_cursor ORDER BY reason IS NOT NULL, fetch_at, response_id
    ) = 1
), walk AS (
    SELECT *, 1 AS page_no, []::VARCHAR[] AS visited FROM best WHERE page_cursor IS NULL
    UNION ALL
    SELECT best.*, walk.page_no + 1, list_append(walk.visited, best.page_cursor)
    FROM walk
    JOIN best ON best.post_id = walk.post_id AND best.page_cursor = walk.next_cursor
    WHERE NOT list_contains(walk.visited, best.page_cursor)
)
SELECT * EXCLUDE (visited), list_contains(visited, next_cursor) AS loops FROM walk
