"""Input tables: declared schemas, Parquet and JDBC scans, schema checks."""

from callscope.sources.tables import (
    CALL_COLUMNS,
    DECLARED,
    TABLE_NAMES,
    CallTables,
    SchemaMismatch,
    compare_schema,
    declared_schema,
    load_tables,
    read_table,
    require_valid_inputs,
    schema_report,
    table_path,
)

__all__ = [
    "CALL_COLUMNS",
    "DECLARED",
    "TABLE_NAMES",
    "CallTables",
    "SchemaMismatch",
    "compare_schema",
    "declared_schema",
    "load_tables",
    "read_table",
    "require_valid_inputs",
    "schema_report",
    "table_path",
]
