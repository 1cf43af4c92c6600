"""Operators of a training-data pipeline: placing, filtering, deduplicating and packing documents."""
