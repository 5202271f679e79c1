"""Data sources: fixed schemas, the raw and cleaned zones, and data folder tables."""
