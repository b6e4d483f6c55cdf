"""Sources and sinks: Parquet tables, CSV files and the layered warehouse."""
