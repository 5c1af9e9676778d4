"""Readers and writers for raw CSV, partitioned Parquet, query results and the catalog."""
