"""Table readers: the Parquet lake and the operational database."""
