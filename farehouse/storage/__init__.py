"""Storage layer: Parquet tables, CSV exports and scratch space."""
