WITH ties AS (
    SELECT source, target FROM reply_network UNION SELECT target, source FROM reply_network
), closed AS (
    SELECT a.source, count(*) AS found
    FROM ties a
    JOIN ties b ON b.source = a.source AND a.target < b.target
    JOIN ties c ON c.source = a.target AND c.target = b.target
    GROUP BY a.source
)
SELECT
    source AS author_id, count(*) AS degree, coalesce(any_value(found), 0) AS triangles,
    2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM ties LEFT JOIN closed USING (source)
GROUP BY source
