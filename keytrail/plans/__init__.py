"""Batch jobs that read input, run the operators and persist the results."""
