SELECT * FROM placed_nodes SEMI JOIN interval_join USING (id)
