WITH nodes AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM comment_nodes WHERE level <= 5
), checked AS (
    SELECT n.root_id, unnest([
        if(n.id IS NULL, 'no_id', NULL),
        if(n.post_id IS NULL, 'no_post_id', NULL),
        if(n.created IS NULL, 'no_time', NULL),
        if(n.post_id <> n.root_post_id, 'other_post', NULL),
        if(p.id IS NOT NULL AND n.parent_id IS DISTINCT FROM p.id, 'wrong_parent', NULL),
        if(n.author_id IS DISTINCT FROM n.author.id, 'author_mismatch', NULL),
        if(n.copies > 1, 'repeated_id', NULL)
    ]) AS rule
    FROM nodes n
    LEFT JOIN nodes p ON p.root_id = n.root_id AND p.path = n.parent_path
)
SELECT root_id, rule, count(*) AS nodes FROM checked WHERE rule IS NOT NULL GROUP BY ALL
