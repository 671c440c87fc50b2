WITH copies AS (
    SELECT comment_id, o.post_id, o.fetch_at, item AS raw_data, stored.fetch_at AS stored_at
    FROM page_offers o
    JOIN raw_comments stored USING (comment_id)
    WHERE o.fetch_at > stored.fetch_at
    QUALIFY row_number() OVER (
        PARTITION BY comment_id ORDER BY o.fetch_at DESC, response_id DESC, position
    ) = 1
), new_ids AS (
    WITH raw_comments AS (SELECT * FROM copies)
    SELECT root_id, id, bool_or(flagged) AS is_flagged
    FROM ({{comment_nodes}})
    WHERE level <= 5
    GROUP BY ALL
), old_ids AS (
    SELECT root_id, id, bool_or(flagged) AS was_flagged
    FROM comment_nodes
    WHERE level <= 5
    GROUP BY ALL
)
SELECT
    comment_id,
    stored_at,
    fetch_at AS refetched_at,
    count(id) FILTER (was_flagged IS NULL) AS new_replies,
    count(id) FILTER (is_flagged IS NULL) AS vanished_replies,
    count(id) FILTER (is_flagged AND NOT was_flagged) AS newly_flagged
FROM copies
LEFT JOIN (SELECT * FROM old_ids FULL JOIN new_ids USING (root_id, id)) ON root_id = comment_id
GROUP BY ALL
