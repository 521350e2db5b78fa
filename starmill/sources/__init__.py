"""Readers and writers: raw JSON, CSV, text and Parquet in; Parquet, CSV and
clustered catalog tables out."""
