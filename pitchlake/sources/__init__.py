"""Readers and writers: Parquet tables, the landing zone, the warehouse and databases."""
