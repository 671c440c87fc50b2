SELECT
    post_id,
    if(post_id IN (SELECT post_id FROM resolve_posts), 1, post_fetched) AS post_fetched,
    if(status = 'complete', 1, comment_fetched) AS comment_fetched,
    post_id IN (SELECT post_id FROM ingest_posts) AS post_stored,
    (SELECT count(*) FROM ingest_comments c WHERE c.post_id = ledger.post_id) AS stored_roots
FROM seed_ledger ledger
LEFT JOIN chain_ends USING (post_id)
