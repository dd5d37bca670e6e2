"""Ingest landed files into typed tables and report on their load status and schemas."""
