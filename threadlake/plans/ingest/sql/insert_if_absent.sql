SELECT comment_id, post_id, fetch_at, response_id, position
FROM page_offers
WHERE comment_id NOT IN (SELECT comment_id FROM raw_comments)
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetch_at, response_id, position) = 1
