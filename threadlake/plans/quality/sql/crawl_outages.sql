WITH moments AS (
    SELECT
        fetch_at AS gap_start,
        lead(fetch_at) OVER (ORDER BY fetch_at) AS gap_end,
        sum(count(DISTINCT response_id)) OVER (ORDER BY fetch_at) AS so_far
    FROM api_responses
    GROUP BY fetch_at
)
SELECT
    gap_start,
    gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    (so_far - lag(so_far, 1, 0) OVER (ORDER BY gap_start))::BIGINT AS responses_before
FROM moments
WHERE gap_seconds > 300
