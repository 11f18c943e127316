"""Readers and writers for Parquet datasets, CSV exports and versioned output tables."""
