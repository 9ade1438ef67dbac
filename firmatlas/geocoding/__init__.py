"""Geocoding of establishments and metrics for geocoding quality."""
