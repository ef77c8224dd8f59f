"""Data sources and sinks: tables, CSV files, ZIP archives and databases."""
