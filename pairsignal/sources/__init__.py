"""Readers and writers for the feed's manifest and archives, CSV and Parquet tables, and shared storage."""
