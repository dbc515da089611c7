"""Sources: the raw Parquet tables, landed CSV export lines and CSV files."""
