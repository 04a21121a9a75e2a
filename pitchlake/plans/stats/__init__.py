"""Baseball statistics queries."""
