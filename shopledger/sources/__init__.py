"""Readers and writers: CSV exports, inbox folders, Parquet tables and scratch space."""
