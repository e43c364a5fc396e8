"""Data and model sources, and storage for results."""
