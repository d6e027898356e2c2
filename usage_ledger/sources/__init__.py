"""Readers and writers: Parquet tables, text files, topics, the catalog and the warehouse."""
