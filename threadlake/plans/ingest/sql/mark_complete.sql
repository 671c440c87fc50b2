SELECT
    post_id,
    if(post_id IN (SELECT post_id FROM raw_posts), 1, post_fetched) AS post_fetched,
    comment_fetched
FROM fetch_status
