"""Readers and writers: raw extracts, dBASE files, the table store, CSV and JDBC."""
