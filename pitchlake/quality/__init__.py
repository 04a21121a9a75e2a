"""Data quality checks and repairs for the warehouse tables."""
