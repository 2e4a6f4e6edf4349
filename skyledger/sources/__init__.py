"""Where data comes from: stored tables, CSV exports and topic records."""

from skyledger.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
