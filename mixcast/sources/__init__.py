"""Readers: declared-schema Parquet tables, CSV folders, workbooks and mixed folders."""
