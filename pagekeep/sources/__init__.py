"""Readers and writers: tables, CSV files, payload files, WARC archives and the remote archive."""
