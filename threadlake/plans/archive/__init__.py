"""Merge, purge, sample and export jobs for the archive of previously collected data."""
