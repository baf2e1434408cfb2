"""Retry-safe Parquet tables and the message store built on them."""
