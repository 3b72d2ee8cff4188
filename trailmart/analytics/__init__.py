"""Analytics over the raw tables for metrics that cannot be derived from the hourly marts."""
