"""Column expressions: cell equality, canonical cell text and row fingerprints."""
