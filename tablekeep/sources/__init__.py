"""Reading tables and writing Parquet folders."""
