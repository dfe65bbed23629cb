"""Storage layer: scratch space, versioned Parquet tables, and the store that groups them."""
