"""Data I/O: explicit schemas, input tables and streams, stored tables, exports and scratch storage."""
