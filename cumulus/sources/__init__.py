"""Readers and writers: Parquet tables, raw log files, delimited text, JDBC and table layouts."""
