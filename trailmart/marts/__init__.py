"""The five hourly marts: definitions, full rebuilds and incremental updates."""
