SELECT response_id, post_id, fetch_at FROM judged_responses WHERE reason = 'no_post_id'
