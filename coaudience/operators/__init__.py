"""Reusable DataFrame transformations for the overlap analyses."""
