"""Readers for source tables, landed files and stored web pages, and writers for results."""
