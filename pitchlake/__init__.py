"""Baseball tracking data on Apache Spark: ingest, search, league feeds, usage and statistics."""

__version__ = "0.1.0"
