"""Extraction, indexing, search and term statistics of crawled news."""
