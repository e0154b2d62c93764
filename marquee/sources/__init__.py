"""Scans and sinks: declared tables, staged CSV files, NDJSON batch files, partitioned tables."""

from marquee.sources.tables import read_table

__all__ = ["read_table"]
