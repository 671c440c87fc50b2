"""Author and community change history, built from the snapshots embedded in posts and comments."""
