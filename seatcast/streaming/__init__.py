"""Streaming tables, updated as source files arrive using the same logic as the batch plans."""
