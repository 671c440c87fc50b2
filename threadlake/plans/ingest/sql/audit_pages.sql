SELECT post_id, page_no, response_id, page_cursor, has_more, offered
FROM walked_pages
JOIN seed_ledger USING (post_id)
WHERE comment_fetched = 0
