"""Reading and writing: Parquet source folders, JDBC, CSV feeds, delimited
exports and the warehouse catalog."""
