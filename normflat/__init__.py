"""Normalize wide, list-valued maker sheets into keyed tables and flatten them back, on Spark."""
