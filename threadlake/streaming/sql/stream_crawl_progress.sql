WITH windowed AS (
    SELECT *, to_timestamp((epoch_us(fetch_at) // 900000000 - unnest([0, 1, 2, 3])) * 900) AS start
    FROM judged_responses
)
SELECT
    start AS window_start,
    kind,
    count(*) AS responses,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    count(*) - count(doc) AS unreadable
FROM windowed
GROUP BY ALL
