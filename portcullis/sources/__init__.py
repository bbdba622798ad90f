"""I/O for export files, input tables, the warehouse, SQL databases and scratch storage."""
