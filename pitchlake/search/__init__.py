"""The five search endpoints, run for a single request or in bulk over a request log."""
