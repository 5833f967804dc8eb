"""I/O for tables, CSV files, shared storage and saved artifacts."""
