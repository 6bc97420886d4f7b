"""Readers and writers: Parquet tables, CSV exports, run-metrics JSON."""
