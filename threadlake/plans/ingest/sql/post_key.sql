SELECT response_id, post_id, post_key FROM judged_responses WHERE kind = 'post'
