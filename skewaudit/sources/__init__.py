"""Readers of the audit's inputs: Parquet tables, CSV files and CSV texts."""
