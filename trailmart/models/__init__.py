"""Models trained on the clickstream."""
