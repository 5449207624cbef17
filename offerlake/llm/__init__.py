"""Operators for preparing large text corpora: counting, deduplicating, scoring, screening and mixing."""
