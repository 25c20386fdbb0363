"""Reusable DataFrame transformations. Publishing output is left to the jobs in ``plans``."""
