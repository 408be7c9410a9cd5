"""Operators for text corpora: scoring, filtering, deduplicating and encoding
documents before language-model training. Nothing outside this package uses it."""
