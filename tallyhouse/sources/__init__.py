"""I/O for source files, dated snapshots, published tables and shared scratch storage."""
