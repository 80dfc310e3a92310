"""Reading inputs (Parquet tables, CSV files) and writing outputs and scratch tables."""
