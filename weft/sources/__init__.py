"""Readers and writers: line tables, web archives and stored tables."""
