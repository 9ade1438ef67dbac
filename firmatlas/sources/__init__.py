"""Readers and writers for ZIP archives, CSV files, address point files, ID lists and Parquet tables."""
