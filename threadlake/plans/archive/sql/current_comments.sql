SELECT *
FROM archive_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_at DESC) = 1
