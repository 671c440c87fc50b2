SELECT
    p.id AS post_id,
    p.comment_count AS declared,
    count(DISTINCT n.id) AS stored,
    if(declared < stored, 0, declared - stored) AS shortfall,
    coalesce(max(n.fetch_at), p.fetch_at) AS seen_at,
    epoch_us(seen_at) - epoch_us(p.created) < 48 * 3600000000 AS window_open
FROM wrapped_posts p
LEFT JOIN comment_nodes n ON n.root_post_id = p.id AND n.level <= 5
WHERE NOT p.flagged
GROUP BY p.id, p.comment_count, p.fetch_at, p.created
