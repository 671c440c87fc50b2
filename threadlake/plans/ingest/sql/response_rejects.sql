SELECT
    response_id, kind, post_id, page_cursor, fetch_at, reason,
    bool_or(reason IS NULL) OVER (PARTITION BY kind, post_id, page_cursor) AS repaired
FROM judged_responses
QUALIFY reason IS NOT NULL
