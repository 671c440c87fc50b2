SELECT 'author' AS entity, author.id, fetch_at, author.name, author.description
FROM wrapped_posts p
QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY fetch_at DESC, p.id) = 1
UNION ALL
SELECT 'community', community_id, fetch_at, community_name, community_description
FROM wrapped_posts
QUALIFY row_number() OVER (PARTITION BY community_id ORDER BY fetch_at DESC, id) = 1
