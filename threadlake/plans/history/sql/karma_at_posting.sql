WITH known AS (
    SELECT author.id AS author_id, fetch_at AS snapshot_at, max(author.karma) AS karma
    FROM author_sightings
    WHERE author.karma IS NOT NULL
    GROUP BY ALL
)
SELECT p.id AS post_id, p.author_id, p.created AS created_at, snapshot_at, karma
FROM wrapped_posts p
ASOF LEFT JOIN known ON known.author_id = p.author_id AND p.created >= known.snapshot_at
WHERE NOT flagged
