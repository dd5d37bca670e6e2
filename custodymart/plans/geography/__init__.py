"""Validation and enrichment of office and hold-room locations."""
