"""Readers for the pipelines' inputs: Parquet tables, text lines, topics and sockets."""
