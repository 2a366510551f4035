"""Table creation, schema evolution, upserts, staging and publishing on plain Parquet.

Concurrent writes to the same table are not supported.
"""
