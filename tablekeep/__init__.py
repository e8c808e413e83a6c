"""Reports, idempotent loads, integrity constraints and maintenance for related Parquet tables on Spark."""
