"""Storage backends: Parquet tables in a shared directory, and relational databases."""
