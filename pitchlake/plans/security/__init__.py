"""Token validation queries."""
