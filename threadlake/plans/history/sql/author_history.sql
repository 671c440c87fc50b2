WITH counted AS (
    SELECT author.id AS author_id, fetch_at, {
        'name': author.name,
        'description': author.description,
        'is_claimed': author.is_claimed,
        'deleted': author_deleted
    } AS state
    FROM author_sightings
    QUALIFY row_number() OVER (PARTITION BY author.id, fetch_at ORDER BY id, root_id, path) = 1
), compared AS (
    SELECT
        *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY author_id ORDER BY fetch_at) AS opens
    FROM counted
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY author_id ORDER BY fetch_at))::INT AS version
    FROM compared
)
SELECT
    author_id,
    version,
    min(fetch_at) AS valid_from,
    lead(min(fetch_at)) OVER (PARTITION BY author_id ORDER BY version) AS valid_to,
    state.*,
    count(*) AS sightings
FROM numbered
GROUP BY author_id, version, state
