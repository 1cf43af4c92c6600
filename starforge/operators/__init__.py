"""Reusable DataFrame operators: dense keys, keep-last deduplication, size-checked lookups."""
