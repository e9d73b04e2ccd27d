"""Readers for stored tables, tab-separated hit files and bucket event notifications."""
