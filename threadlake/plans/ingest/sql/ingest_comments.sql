WITH stored AS (
    SELECT comment_id, post_id, fetch_at, raw_data, false AS is_new FROM raw_comments
    UNION ALL
    SELECT comment_id, post_id, fetch_at, item::VARCHAR, true
    FROM page_offers
    WHERE response_id IN (SELECT response_id FROM audit_pages)
        AND comment_id NOT IN (SELECT comment_id FROM raw_comments)
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetch_at, response_id, position) = 1
)
SELECT
    * EXCLUDE (is_new),
    len([kind FOR kind IN json_type(raw_data, '$.replies[*]') IF kind = 'OBJECT'])::INT AS replies,
    is_new
FROM stored
