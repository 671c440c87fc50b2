WITH refetched AS (
    WITH raw_posts AS (
        SELECT fetch_at, doc AS raw_data
        FROM judged_responses
        WHERE kind = 'post'
        QUALIFY row_number() OVER (
            PARTITION BY (doc ->> '$.post.id') ORDER BY fetch_at DESC, response_id DESC
        ) = 1
    )
    SELECT * FROM ({{wrapped_posts}})
)
SELECT
    id AS post_id,
    a.fetch_at AS stored_at,
    b.fetch_at AS refetched_at,
    a.flagged AS was_deleted,
    b.flagged AS now_deleted,
    a.title IS DISTINCT FROM b.title OR a.content IS DISTINCT FROM b.content AS edited,
    b.upvotes - a.upvotes AS upvote_change,
    b.comment_count - a.comment_count AS comment_count_change
FROM wrapped_posts a
JOIN refetched b USING (id)
WHERE b.fetch_at > a.fetch_at
