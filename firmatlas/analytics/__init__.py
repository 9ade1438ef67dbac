"""Statistics, spatial analyses and record linkage over the registry."""
