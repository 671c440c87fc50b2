SELECT
    n.root_post_id AS post_id,
    CASE
        WHEN n.level > 5 THEN 'too_deep'
        WHEN n.flagged THEN 'flagged'
        WHEN kept.id IS NOT NULL THEN 'kept'
        WHEN windowed.id IS NOT NULL THEN 'deleted_author'
        WHEN n.id IS NULL THEN 'no_id'
        WHEN NOT placed.has_post THEN 'no_post'
        WHEN placed.delay_us IS NULL THEN 'no_time'
        WHEN placed.delay_us < 0 THEN 'before_post'
        ELSE 'too_late'
    END AS outcome,
    count(*) AS nodes
FROM comment_nodes n
LEFT JOIN placed_nodes placed USING (root_id, path)
LEFT JOIN windowed_nodes windowed USING (root_id, path)
LEFT JOIN retained_nodes kept USING (root_id, path)
GROUP BY ALL
