"""Readers for Parquet tables, text and JSON files, and broker-style message streams."""
