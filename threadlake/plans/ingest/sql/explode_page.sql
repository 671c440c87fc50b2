SELECT response_id, position, comment_id, post_id, fetch_at FROM page_offers
