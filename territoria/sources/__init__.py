"""Readers and writers of the raw and prepared layers."""

from territoria.sources.raw import RAW_TABLES, read_raw, read_source

__all__ = ["RAW_TABLES", "read_raw", "read_source"]
