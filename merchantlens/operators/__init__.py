"""Relational operators: quality rules, deduplication, enrichment, ranking and statistics."""
