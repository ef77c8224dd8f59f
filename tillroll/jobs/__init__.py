"""Batch jobs that write tables: loads, incremental updates and report runs."""
