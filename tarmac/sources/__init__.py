"""Sources and sinks: Parquet tables, CSV files, text lines and shared scratch folders."""
