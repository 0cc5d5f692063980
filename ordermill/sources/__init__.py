"""Storage I/O for input tables, delivered CSV files, scratch space and published tables."""
