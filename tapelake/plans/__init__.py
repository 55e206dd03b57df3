"""Batch jobs that read stored or landing tables, apply operators and write the results."""
