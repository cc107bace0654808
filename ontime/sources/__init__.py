"""Scans of stored tables, CSV order files and result sinks."""
