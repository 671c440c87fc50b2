WITH written AS (
    SELECT community_id, author_id, count(*) AS x
    FROM all_activities
    WHERE NOT is_post AND author_id IS NOT NULL AND community_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        (SELECT sum(abs(a.x - b.x)) FROM written b WHERE b.community_id = a.community_id) AS apart,
        sum(x) OVER (PARTITION BY community_id ORDER BY x DESC, author_id) - x AS above,
        sum(x) OVER (PARTITION BY community_id) AS total
    FROM written a
)
SELECT
    community_id,
    sum(x)::BIGINT AS comments,
    count(*) AS authors,
    sum(apart) / (2 * authors * comments) AS gini,
    max(x) / comments AS top_share,
    count(*) FILTER (2 * above < total) AS authors_for_half
FROM compared
GROUP BY community_id
