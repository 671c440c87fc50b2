SELECT response_id, post_id, page_cursor, fetch_at FROM judged_responses WHERE reason = 'no_cursor'
