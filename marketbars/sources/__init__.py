"""Data sources and sinks: landed files, tables, queues and scratch storage."""
