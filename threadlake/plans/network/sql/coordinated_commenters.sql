WITH timed AS (
    SELECT author_id, post_id, created_at FROM current_comments
    WHERE author_id IS NOT NULL AND post_id IS NOT NULL AND created_at IS NOT NULL
), reach AS (
    SELECT author_id, count(DISTINCT post_id) AS posts FROM timed GROUP BY author_id
), met AS (
    SELECT a.author_id AS author_a, b.author_id AS author_b, count(DISTINCT post_id) AS posts_met
    FROM timed a JOIN timed b USING (post_id)
    WHERE a.author_id < b.author_id
        AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 60000000
    GROUP BY ALL
)
SELECT
    author_a, author_b, posts_met, a.posts AS posts_a, b.posts AS posts_b,
    posts_met / least(a.posts, b.posts) AS overlap
FROM met JOIN reach a ON a.author_id = author_a JOIN reach b ON b.author_id = author_b
WHERE posts_met >= 2
