"""Table schemas, scans, text loaders and sinks."""

from shopfloor.sources.tables import (
    MANDATORY, SCHEMAS, STORE_TABLES, SchemaMismatch, Store, check_schema, scan_table,
    table_path,
)
