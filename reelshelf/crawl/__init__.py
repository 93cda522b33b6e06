"""Crawl state management: response handling, document merging and the crawl frontier."""
