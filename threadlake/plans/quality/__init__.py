"""Data quality audits for the collected data and the preparation filters."""
