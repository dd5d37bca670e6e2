"""Incremental updates that apply new releases and corrections to stored tables without a full rebuild."""
