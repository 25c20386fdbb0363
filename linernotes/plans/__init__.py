"""Batch jobs: each reads its input, applies operators and publishes its output atomically."""
