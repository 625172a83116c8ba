"""Table sources and sinks: declared-schema scans, curated writes, priors and models."""

from tailwag.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
