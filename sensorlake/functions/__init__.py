"""Column expressions for parsing, hourly time keys, paths and great-circle distances."""
