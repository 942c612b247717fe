"""Readers and writers for stored tables, archived pages, exported records and intermediate results."""
