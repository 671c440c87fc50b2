SELECT
    root_id, path, id, post_id,
    CASE
        WHEN NOT has_post THEN 'no_post'
        WHEN delay_us IS NULL THEN 'no_time'
        WHEN delay_us < 0 THEN 'before_post'
        WHEN delay_us > 48 * 3600000000 THEN 'too_late'
        ELSE 'within'
    END AS placement
FROM windowed_nodes
