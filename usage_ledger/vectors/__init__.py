"""Similarity search, grouping and clustering over embedding columns."""
