-- Where the chain of each post that has a first page ends.
SELECT
    post_id,
    CASE
        WHEN NOT has_more THEN 'complete'
        WHEN next_cursor IS NULL THEN 'broken'
        WHEN loops THEN 'cycle'
        ELSE 'waiting'
    END AS status,
    page_no::BIGINT AS pages,
    (sum(offered) OVER (PARTITION BY post_id))::BIGINT AS offered,
    next_cursor AS open_cursor,
    page_cursor AS last_cursor
FROM walked_pages
QUALIFY page_no = max(page_no) OVER (PARTITION BY post_id)
