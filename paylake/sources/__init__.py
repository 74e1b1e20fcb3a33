"""Sources and sinks: CSV files and landed lines, Parquet tables, shared work folders."""
