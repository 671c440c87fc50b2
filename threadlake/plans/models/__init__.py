"""Spark MLlib models trained on posts and authors."""
