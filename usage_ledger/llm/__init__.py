"""Text corpus preparation for language model training: scoring, deduplication, formatting and tokenization.

See ``documents`` for how all operators handle nulls, duplicate rows and column name collisions.
"""
