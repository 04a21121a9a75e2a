"""Landing zone and ingestion queries."""
