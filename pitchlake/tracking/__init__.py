"""Tracking file ingestion: vendor file discovery, parsing, validation and warehouse loading."""
