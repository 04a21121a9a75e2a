"""Baseball statistics computed from pitch tracking data."""
