"""Transform the raw store's JSON into five analysis-ready tables."""
