WITH spaced AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
        PARTITION BY author_id ORDER BY created_at
    ) AS pause_us
    FROM all_activities
    WHERE author_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (
        PARTITION BY author_id ORDER BY created_at
    ) AS session_no
    FROM spaced
)
SELECT
    author_id,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) FILTER (is_post) AS posts,
    count(*) FILTER (NOT is_post) AS comments,
    count(DISTINCT post_id) AS threads
FROM numbered
GROUP BY author_id, session_no
