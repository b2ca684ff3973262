"""Readers: landed CSV lines, zipped daily downloads and stored tables."""
