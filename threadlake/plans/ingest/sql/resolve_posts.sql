SELECT post_id, post_key, fetch_at, response_id
FROM judged_responses
JOIN seed_ledger USING (post_id)
WHERE post_fetched = 0 AND post_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetch_at, response_id) = 1
