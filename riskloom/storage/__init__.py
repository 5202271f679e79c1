"""Storage layer: shared scratch space, Parquet folders, versioned tables and the warehouse."""
