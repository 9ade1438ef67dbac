"""Models trained on the registry and address point data."""
