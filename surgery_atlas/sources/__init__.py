"""Readers and writers: Parquet tables, versioned outputs and folders of per-postcode files."""
