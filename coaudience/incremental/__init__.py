"""Stored results that are updated incrementally as new months, deliveries and recrawls arrive."""
