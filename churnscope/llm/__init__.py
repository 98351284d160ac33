"""Operators for preparing large text corpora: deduplication, filtering, tagging and encoding."""
