"""Readers for the inputs: a folder of JSON files, a relational database, or Parquet tables."""
