"""Column expressions for validation, dot products, hashing, dates and metrics."""
