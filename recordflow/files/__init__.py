"""Validation and ingestion of branch CSV files with varying headers and data quality issues."""
