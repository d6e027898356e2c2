"""Embedders, prompts and answer providers for explaining costs."""
