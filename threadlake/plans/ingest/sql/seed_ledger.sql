SELECT
    post_id,
    coalesce(post_fetched, 0) AS post_fetched,
    coalesce(comment_fetched, 0) AS comment_fetched,
    coalesce(listed.n, 0) AS times_listed,
    known.post_id IS NULL AS is_new
FROM fetch_status known
FULL JOIN (SELECT post_id, count(*) AS n FROM id_list_scan GROUP BY ALL) listed USING (post_id)
