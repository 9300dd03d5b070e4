"""Readers for the source exports, as typed Parquet tables or raw CSV files."""
