"""Relational building blocks the marts and merges are composed of."""
