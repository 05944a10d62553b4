"""Readers for the raw operational extracts a nightly load receives."""

from salesgrid.sources.tables import SOURCE_TABLES, Sources, read_source, scan_window, stream_source

__all__ = ["SOURCE_TABLES", "Sources", "read_source", "scan_window", "stream_source"]
