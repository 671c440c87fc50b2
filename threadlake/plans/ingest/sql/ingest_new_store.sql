WITH no_rows AS (
    SELECT '' AS comment_id, '' AS post_id, now() AS fetch_at, '{}' AS raw_data WHERE false
),
fetch_status AS (SELECT post_id, 0 AS post_fetched, 0 AS comment_fetched FROM no_rows),
raw_posts AS (SELECT post_id, fetch_at, raw_data FROM no_rows),
raw_comments AS (SELECT * FROM no_rows)
SELECT * FROM ({{ingest_round}})
