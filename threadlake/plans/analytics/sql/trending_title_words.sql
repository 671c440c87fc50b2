WITH dated AS (
    SELECT id, title, date_trunc('week', timezone('UTC', created_at))::DATE AS week
    FROM archive_posts
    WHERE title IS NOT NULL AND created_at IS NOT NULL
), weekly AS (
    SELECT week, lower(run) AS word, count(DISTINCT id) AS posts
    FROM dated, unnest(regexp_extract_all(title, '\pL+')) runs (run)
    GROUP BY ALL
), gains AS (
    SELECT a.*, coalesce(b.posts, 0) AS previous_posts, a.posts - previous_posts AS gain
    FROM weekly a
    LEFT JOIN weekly b ON b.word = a.word AND b.week = a.week - 7
)
SELECT
    week,
    (row_number() OVER (PARTITION BY week ORDER BY gain DESC, word))::INT AS position,
    word, posts, previous_posts, gain
FROM gains
WHERE gain > 0 AND week > (SELECT min(week) FROM dated)
QUALIFY position <= 10
