"""Sources and sinks: Parquet tables, CSV exports, NDJSON text and message topics."""
