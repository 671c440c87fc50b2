"""Ingest landed API responses for a list of post IDs into a raw store with a progress ledger."""
