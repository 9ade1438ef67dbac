"""Ingest, extract, geocode and analyse Brazil's monthly company registry with PySpark."""

__version__ = "0.1.0"
