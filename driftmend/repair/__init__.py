"""Repair data and SQL text broken by an upstream column rename."""
