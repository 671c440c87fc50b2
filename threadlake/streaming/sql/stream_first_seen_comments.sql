WITH objects AS (
    SELECT comment_id, response_id, fetch_at, item AS doc
    FROM page_offers
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY response_id, position) = 1
)
SELECT comment_id, response_id, fetch_at, post_id, author_id, upvotes FROM ({{typed_objects}})
