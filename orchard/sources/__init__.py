"""Readers and writers: declared input schemas, CSV and Parquet sinks, page lookups."""
