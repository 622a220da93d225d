"""Data I/O: table schemas, CSV files, scratch storage and incrementally updated tables."""
