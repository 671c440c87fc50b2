"""Collect, clean and analyse the posts and reply trees of a discussion site with PySpark."""

__version__ = "0.1.0"
