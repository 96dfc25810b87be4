"""Readers and writers for API responses, CSV files, Parquet inputs and catalog tables."""
