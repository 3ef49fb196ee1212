"""Readers for CSV extracts, Parquet tables, inbox folders and feeds."""
