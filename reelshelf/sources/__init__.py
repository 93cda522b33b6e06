"""Readers and writers for crawl tables, JSON files, published snapshots and databases."""
