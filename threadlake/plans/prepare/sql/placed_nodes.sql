-- The live comments down to level 5, with their delay after a retained post.
SELECT n.*, p.id IS NOT NULL AS has_post, epoch_us(n.created) - epoch_us(p.created) AS delay_us
FROM comment_nodes n
LEFT JOIN retained_posts p ON p.id = n.post_id
WHERE level <= 5 AND NOT n.flagged
