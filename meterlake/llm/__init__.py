"""Operators that prepare text corpora: filters, deduplication, scoring, archives and mixing."""
