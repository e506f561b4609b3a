"""Ingest raw health data sources into typed bronze tables.

Each source has a pure transformation and a ``store_`` function that writes its result with a manifest.
"""
