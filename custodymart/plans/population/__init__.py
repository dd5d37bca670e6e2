"""Facility population counts, both reported and derived from stints."""
