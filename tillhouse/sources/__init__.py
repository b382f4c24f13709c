"""Data I/O: declared schemas, the source extract, CSV files, persisted tables and SQL views."""
