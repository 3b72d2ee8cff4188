"""Spark clickstream warehouse that builds hourly marts from zipped event files and serves dashboard queries."""

__version__ = "0.1.0"
