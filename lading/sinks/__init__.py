"""Writers: keyed Parquet tables and JDBC tables."""
