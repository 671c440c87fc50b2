SELECT
    a.community_id,
    week,
    (row_number() OVER (
        PARTITION BY a.community_id, week ORDER BY score DESC, a.created_at, post_id
    ))::INT AS position,
    post_id, title, score, name AS author_name
FROM all_activities a
JOIN archive_posts p ON p.id = post_id
LEFT JOIN archive_post_authors w ON w.id = a.author_id
WHERE is_post AND a.community_id IS NOT NULL AND week IS NOT NULL
QUALIFY position <= 3
