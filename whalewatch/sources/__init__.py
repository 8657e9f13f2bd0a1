"""Readers and writers for Parquet catalogs, JSON Lines exports, CSV files and databases."""
