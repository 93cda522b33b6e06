"""Crawl tracking, a relational catalog and reports for anime and manga, built on Apache Spark."""

__version__ = "0.2.0"
