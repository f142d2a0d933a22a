"""I/O for raw tables, CSV, Parquet, catalog databases and the shared scratch directory."""
