"""Schema and value drift detection between a baseline and a new load."""
