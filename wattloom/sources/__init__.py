"""Readers and writers for the raw feeds, CSV exports, partitioned tables and reports."""
