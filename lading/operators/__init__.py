"""Relational operators: deduplication, Bloom filters, batching and reports."""
