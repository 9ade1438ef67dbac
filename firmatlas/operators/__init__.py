"""General-purpose DataFrame operators that Spark does not provide. They contain no registry-specific logic.

Each is designed for skewed input, where a single key may account for a large share of all rows.
"""
