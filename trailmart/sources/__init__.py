"""Readers for the bucket, its zip archives and Parquet input tables."""
