"""Readers and writers: Parquet tables, CSV and JSON interchange files, the
Parquet-backed graph store and saved MLlib pipelines."""
