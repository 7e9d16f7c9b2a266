"""Readers and writers: JSON Lines logs, date-partitioned Parquet tables and scratch storage."""
