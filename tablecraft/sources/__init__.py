"""Source readers, declared schemas and table writers."""

from tablecraft.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
