"""Independent DuckDB SQL reference queries for testing the sources and sinks."""

from offerscore.operators.sql import ALL_RECORDS, RECORDS_WITH_KEY

SOURCE_QUERY_EXTRACT = RECORDS_WITH_KEY
SINK_DATED_SNAPSHOT = "SELECT * EXCLUDE (run_date), run_date FROM raw_snapshots"
SCAN_DATED_SNAPSHOT = """
    SELECT * EXCLUDE (run_date) FROM raw_snapshots WHERE run_date = (SELECT max(run_date) FROM raw_snapshots)"""
SCAN_PARQUET_RECURSIVE = "SELECT * EXCLUDE (run_date) FROM raw_snapshots"
REPARTITION_FIXED = ALL_RECORDS
