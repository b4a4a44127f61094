"""I/O for bronze files, Parquet tables, the warehouse and the fare services."""
