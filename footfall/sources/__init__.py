"""Readers and writers for the event log, the lake, the search index, the warehouse and CSV exports."""
