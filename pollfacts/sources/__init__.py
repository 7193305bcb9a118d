"""Parquet sources and sinks, table names, and source schema checks."""

from pollfacts.sources.schemas import (
    EVENT_SCHEMA,
    REQUIRED_COLUMNS,
    SESSION_SCHEMA,
    SourceSchemaError,
    assert_sources_usable,
    source_schema_check,
)
from pollfacts.sources.tables import (
    DIMENSION_TABLES,
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    SHIPPING_LINES,
    SOURCE_TABLES,
    TERMINALS,
    TRANSACTION_SCHEDULES,
    read_table,
    table_path,
    write_parquet,
)

__all__ = [
    "DIMENSION_TABLES",
    "EVENTS",
    "EVENT_SCHEMA",
    "LINKS",
    "REQUIRED_COLUMNS",
    "SESSIONS",
    "SESSION_SCHEMA",
    "SHIPMENT_SCHEDULES",
    "SHIPPING_LINES",
    "SOURCE_TABLES",
    "SourceSchemaError",
    "TERMINALS",
    "TRANSACTION_SCHEDULES",
    "assert_sources_usable",
    "read_table",
    "source_schema_check",
    "table_path",
    "write_parquet",
]
