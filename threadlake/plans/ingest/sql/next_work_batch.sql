SELECT
    *,
    (row_number() OVER (PARTITION BY status_column ORDER BY post_id))::INT AS position,
    count(*) OVER (PARTITION BY status_column) AS pending_total
FROM pending_ids
QUALIFY position <= 50
