WITH weeks AS (
    SELECT DISTINCT author_id, week, min(week) OVER (PARTITION BY author_id) AS cohort_week
    FROM all_activities
    WHERE author_id IS NOT NULL AND week IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT author_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INT AS weeks_since,
    count(*) AS authors,
    cohort_size,
    count(*) / cohort_size AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, cohort_size
