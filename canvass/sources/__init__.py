"""Sources and sinks: Parquet survey tables, CSV files and raw CSV upload lines."""
