"""Sources and sinks: Parquet tables, delimited text, CSV and text reports."""
