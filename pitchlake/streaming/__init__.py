"""Streaming jobs that each watch a directory for new Parquet files.

These jobs accept arbitrarily late data, so a watermark could never evict state from a state store.
State is kept in tables instead, and each micro-batch reads and rewrites only the part it affects.
"""
