SELECT * FROM flatten_replies WHERE level = 1
