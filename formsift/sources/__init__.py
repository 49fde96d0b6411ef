"""Data sources and sinks: Parquet tables, CSV exports, workbooks and output directories."""
