"""Parquet tables and exports with atomic commits, so readers never see partial writes."""
