"""Data quality checks for the published records."""
