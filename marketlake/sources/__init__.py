"""Typed readers and writers: tables folders, landed vendor files, the Parquet warehouse, JDBC."""
