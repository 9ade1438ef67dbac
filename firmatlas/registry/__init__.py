"""Non-spatial filters, data quality checks and change history for the registry."""
