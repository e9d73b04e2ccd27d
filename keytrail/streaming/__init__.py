"""Structured Streaming jobs that incrementally update stored results as hits and files arrive."""
