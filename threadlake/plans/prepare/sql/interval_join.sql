SELECT root_id, path, id, post_id, delay_us
FROM placed_nodes
WHERE delay_us BETWEEN 0 AND 48 * 3600000000
