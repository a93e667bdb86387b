"""Operators for preparing text corpora: deduplication, filtering, sharding, tokens and packing."""
