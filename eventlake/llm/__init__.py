"""Preparing web text as training data: scoring, cleaning, deduplicating, packing."""
