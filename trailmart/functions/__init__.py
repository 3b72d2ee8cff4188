"""Column expressions for event times, file dates, page types and strict JSON parsing."""
