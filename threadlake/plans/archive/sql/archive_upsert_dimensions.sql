WITH archived AS (
    SELECT 'archive_post_authors' AS table_name, * FROM archive_post_authors
    UNION ALL BY NAME
    SELECT 'archive_comment_authors' AS table_name, * FROM archive_comment_authors
    UNION ALL BY NAME
    SELECT 'archive_communities' AS table_name, * FROM archive_communities
), prepared AS (
    SELECT 'archive_post_authors' AS table_name, * FROM ready_post_authors
    UNION ALL BY NAME
    SELECT 'archive_comment_authors' AS table_name, * FROM ready_comment_authors
    UNION ALL BY NAME
    SELECT 'archive_communities' AS table_name, * FROM ready_communities
), candidates AS (
    SELECT *, false AS is_new FROM archived
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM prepared WHERE id IS NOT NULL
)
SELECT
    table_name,
    id,
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN count(*) OVER (PARTITION BY table_name, id) = 1 THEN 'inserted'
        ELSE 'updated'
    END AS action,
    fetch_at, name, description, karma
FROM candidates
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY fetch_at DESC, is_new) = 1
