"""Data sources and sinks: Parquet tables, CSV exports and published table sets."""
