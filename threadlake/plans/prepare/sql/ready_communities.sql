SELECT
    community_id AS id, fetch_at, community_name AS name,
    community_display_name AS display_name, community_description AS description
FROM retained_posts p
QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY fetch_at DESC, p.id) = 1
