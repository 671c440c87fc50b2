WITH grains AS (
    SELECT
        ['community_day', 'community', 'day', 'total'][grouping(community_id, day) + 1] AS grain,
        community_id,
        day,
        count(*) FILTER (is_post) AS posts,
        count(*) FILTER (NOT is_post) AS comments,
        count(DISTINCT author_id) AS authors
    FROM all_activities
    WHERE community_id IS NOT NULL AND day IS NOT NULL
    GROUP BY CUBE (community_id, day)
    HAVING count(*) > 0
)
SELECT grain, community_id, day, name AS community_name, posts, comments, authors
FROM grains
LEFT JOIN archive_communities ON id = community_id
