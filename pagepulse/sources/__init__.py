"""Readers and writers: landed Parquet tables, topic streams and file sinks."""
