"""Readers and writers: raw tables, JSON manifests, the page archive and the warehouse."""
