"""Readers for the raw inputs and the staged Parquet table store."""
