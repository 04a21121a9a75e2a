"""League feed queries."""
