SELECT
    post_id,
    coalesce(status, 'waiting') AS status,
    coalesce(pages, 0) AS pages,
    coalesce(offered, 0) AS offered,
    open_cursor
FROM (SELECT DISTINCT post_id FROM api_responses WHERE kind = 'comments')
LEFT JOIN chain_ends USING (post_id)
