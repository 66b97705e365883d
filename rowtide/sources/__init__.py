"""Readers and writers: Parquet tables, change logs, JDBC databases and Avro files."""
