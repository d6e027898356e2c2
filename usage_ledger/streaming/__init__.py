"""Structured Streaming jobs for ingestion and previews. Only batch jobs publish data."""
