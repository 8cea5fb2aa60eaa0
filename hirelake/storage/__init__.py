"""Parquet storage with atomic writes."""
