"""Column expressions: JSON image access, temporal and decimal encodings, type maps."""
