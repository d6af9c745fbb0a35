"""Readers and writers: Parquet tables, CSV extracts, JDBC databases, landed files."""
