"""Operators that prepare large text corpora: duplicates, filters, counts, mixes and formats."""
