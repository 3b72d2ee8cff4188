"""Ingestion of source files into the raw tables, and pre-load audits."""
