"""Spark ML pipeline stages, tuning, persistence and versioning."""
