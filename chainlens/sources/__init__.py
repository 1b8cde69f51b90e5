"""Table schemas, loading, and ingest jobs for the raw chain tables."""

from chainlens.sources.tables import (
    SCHEMAS, TABLE_NAMES, Tables, load_tables, read_table, tables_from_frames)

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables", "read_table", "tables_from_frames"]
