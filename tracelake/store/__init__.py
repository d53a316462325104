"""The trace store: Parquet tables in the Spark catalog and the jobs that write to them."""
