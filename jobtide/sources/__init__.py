"""Readers and writers: Parquet tables, headed CSV exchange files, the JSON cache file, tag pages."""
