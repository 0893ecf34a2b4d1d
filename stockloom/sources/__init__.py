"""Readers and writers for Parquet tables, sheet exports, media files and the shop database."""
