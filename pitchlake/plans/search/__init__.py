"""Queries for the five search endpoints and the search request log."""
