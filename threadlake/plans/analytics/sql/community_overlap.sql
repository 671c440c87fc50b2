WITH members AS (
    SELECT community_id, author_id, count(*) OVER (PARTITION BY community_id) AS size
    FROM all_activities
    WHERE author_id IS NOT NULL AND community_id IS NOT NULL
    GROUP BY community_id, author_id
)
SELECT
    a.community_id AS community_a,
    b.community_id AS community_b,
    a.size AS members_a,
    b.size AS members_b,
    count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a
JOIN members b ON a.author_id = b.author_id AND a.community_id < b.community_id
GROUP BY 1, 2, 3, 4
