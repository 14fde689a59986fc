"""I/O for input tables, landed files, persisted tables and scratch storage."""
