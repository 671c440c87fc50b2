WITH judged AS (
    SELECT
        f.*,
        post_fetched = 1 AND post_id NOT IN (SELECT post_id FROM raw_posts) AS post_reopened,
        comment_fetched = 1 AND coalesce(window_open, false) AS comments_reopened,
        (SELECT count(*) FROM raw_comments c WHERE c.post_id = f.post_id) AS roots
    FROM fetch_status f LEFT JOIN comment_coverage USING (post_id)
)
SELECT
    post_id,
    if(post_reopened, 0, post_fetched) AS post_fetched,
    if(comments_reopened, 0, comment_fetched) AS comment_fetched,
    post_reopened,
    comments_reopened,
    if(comments_reopened, roots, 0) AS roots_removed,
    if(comments_reopened, 0, roots) AS stored_roots
FROM judged
