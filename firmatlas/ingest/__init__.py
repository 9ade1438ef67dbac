"""Ingestion of published ZIP archives into Parquet tables."""
