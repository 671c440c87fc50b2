SELECT
    post_id,
    coalesce(status, 'waiting') AS status,
    coalesce(pages, 0) AS pages,
    coalesce(offered, 0) AS offered,
    open_cursor,
    last_cursor
FROM seed_ledger
LEFT JOIN chain_ends USING (post_id)
WHERE comment_fetched = 0
