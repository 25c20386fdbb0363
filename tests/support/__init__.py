"""Synthetic test data, pure-Python reference implementations of the Spark jobs, and row comparison helpers."""
