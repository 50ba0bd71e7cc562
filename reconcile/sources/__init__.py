"""Reading extracts (Parquet tables, CSV files, delivered lines) and writing reports."""
