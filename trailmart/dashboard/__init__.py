"""Dashboard charts and filters, served from the stored marts."""
