"""Table readers and writers for Parquet and CSV exports, databases, storage layers and scratch space."""
