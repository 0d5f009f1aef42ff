"""Parquet tables in the Spark catalog, and the write operations used to load them."""
