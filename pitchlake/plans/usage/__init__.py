"""Queries on widget usage."""
