WITH names AS (
    SELECT 'posts' AS table_name, name
    FROM wrapped_posts, unnest(json_keys(doc)) keys (name)
    WHERE name NOT IN ('author', 'community')
    UNION
    SELECT 'posts', unnest(['community_id', 'community_name', 'community_display_name'])
    UNION
    SELECT 'comments', name
    FROM comment_nodes, unnest(json_keys(doc)) keys (name)
    WHERE level <= 5 AND name NOT IN ('author', 'replies')
    UNION
    SELECT 'post_communities', unnest(json_keys(doc, '$.community')) FROM retained_posts
    UNION
    SELECT unnest(['posts', 'comments', 'post_communities']), 'fetch_at'
    UNION
    SELECT table_name, unnest([
        'fetch_at', 'id', 'name', 'description', 'avatar_url', 'karma', 'follower_count',
        'following_count', 'is_claimed', 'is_active', 'created_at', 'last_active', 'deleted_at'
    ])
    FROM (VALUES ('post_authors'), ('comment_authors')) author_tables (table_name)
), layouts AS (
    SELECT table_name, string_agg(name, ',' ORDER BY name) AS column_names FROM names GROUP BY ALL
)
SELECT
    table_name,
    count(fetch_at) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    max(fetch_at) AS latest_fetch_at,
    column_names
FROM layouts
LEFT JOIN ready_rows USING (table_name)
GROUP BY ALL
