"""Readers and writers: raw tables, Parquet layers, JSON, CSV, JDBC and small documents."""
