SELECT
    count(*) FILTER (delay_us BETWEEN 0 AND 48 * 3600000000) AS within_window,
    count(*) FILTER (delay_us NOT BETWEEN 0 AND 48 * 3600000000) AS outside_window,
    count(*) FILTER (delay_us < 0) AS before_post,
    count(*) FILTER (NOT has_post) AS no_post,
    count(*) FILTER (has_post AND delay_us IS NULL) AS no_time
FROM placed_nodes
