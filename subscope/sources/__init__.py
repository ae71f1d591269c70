"""Schemas, readers, loaders with quarantine, and table writers."""

from subscope.sources.schemas import SCHEMAS
from subscope.sources.tables import Tables, read_table, register_views, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "register_views", "table_path"]
