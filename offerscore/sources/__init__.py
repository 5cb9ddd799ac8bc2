"""Readers and writers for warehouses, Parquet folders, date-partitioned stores, keyed tables, models and run logs."""
