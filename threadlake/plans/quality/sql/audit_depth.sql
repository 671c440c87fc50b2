SELECT
    level,
    count(*) AS replies,
    count(DISTINCT root_id) AS trees,
    lead(count(*), 1, 0) OVER (ORDER BY level) AS children
FROM comment_nodes
GROUP BY level
QUALIFY level BETWEEN 1 AND 5
