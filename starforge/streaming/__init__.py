"""Structured Streaming jobs that keep landing tables and reports current."""
