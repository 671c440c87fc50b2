WITH trees AS (
    SELECT post_id, count(*) AS n, max(fetch_at) AS fetch_at FROM raw_comments GROUP BY ALL
), candidates AS (
    SELECT
        post_id,
        unnest([
            if(post_fetched = 1 AND p.post_id IS NULL, 'marked_not_stored', NULL),
            if(post_fetched = 0 AND p.post_id IS NOT NULL, 'stored_not_marked', NULL),
            if(comment_fetched = 0 AND n > 0, 'comments_unfinished', NULL),
            if(ledger.post_id IS NULL, 'not_in_ledger', NULL),
            if(n > 0 AND p.post_id IS NULL, 'comments_without_post', NULL)
        ]) AS problem,
        coalesce(n, 0) AS stored_roots,
        greatest(p.fetch_at, trees.fetch_at) AS last_fetch_at
    FROM fetch_status ledger
    FULL JOIN raw_posts p USING (post_id)
    FULL JOIN trees USING (post_id)
)
SELECT * FROM candidates WHERE problem IS NOT NULL AND post_id IS NOT NULL
