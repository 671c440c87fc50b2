SELECT
    root_id, n.id AS comment_id, n.post_id, p.community_id,
    epoch_us(n.created) - epoch_us(p.created) AS delay_us
FROM comment_nodes n
JOIN wrapped_posts p ON p.id = n.post_id
WHERE level <= 5 AND NOT n.flagged AND NOT p.flagged AND n.id IS NOT NULL
    AND delay_us BETWEEN 0 AND 48 * 3600000000
