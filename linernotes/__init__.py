"""Spark jobs that load scraped album-review pages into a validated warehouse and run analytics on it."""

__version__ = "0.1.0"
