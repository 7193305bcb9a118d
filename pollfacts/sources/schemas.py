"""Required source columns, declared stream schemas, and the pre-run schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pollfacts.sources.tables import (
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    SOURCE_TABLES,
    TRANSACTION_SCHEDULES,
    read_table,
)

_SCHEDULE_COLUMNS = (
    "id",
    "created_at",
    "target_id",
    "target_type",
    "search_type",
    "status",
    "terminated_at",
    "termination_code",
    "next_refresh_at",
    "last_refresh_at",
    "_export_timestamp",
)

# Columns each job reads, per source table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    SESSIONS: (
        "id",
        "created_at",
        "context",
        "status",
        "terminal_id",
        "shipping_line_id",
        "transaction_id",
        "shipment_id",
        "_export_timestamp",
    ),
    LINKS: ("shipment_id", "containertransaction_id"),
    EVENTS: ("id", "created_at", "transaction_id", "source", "shipping_line_id", "terminal_id"),
    TRANSACTION_SCHEDULES: _SCHEDULE_COLUMNS + ("transaction_id", "context"),
    SHIPMENT_SCHEDULES: _SCHEDULE_COLUMNS + ("shipment_id",),
}

_TS = T.TimestampType()
_L = T.LongType()
_S = T.StringType()

# Declared schemas for reading the sources as streams.
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("created_at", _TS),
        T.StructField("context", _S),
        T.StructField("status", _S),
        T.StructField("terminal_id", _L),
        T.StructField("shipping_line_id", _L),
        T.StructField("transaction_id", _L),
        T.StructField("shipment_id", _L),
        T.StructField("_export_timestamp", _TS),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("created_at", _TS),
        T.StructField("transaction_id", _L),
        T.StructField("source", _S),
        T.StructField("shipping_line_id", _L),
        T.StructField("terminal_id", _L),
        T.StructField("event_code", _S),
        T.StructField("occurred_at", _TS),
        T.StructField("is_estimated", T.BooleanType()),
        T.StructField("data", _S),
    ]
)

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


class SourceSchemaError(ValueError):
    """A source lacks a required column or holds it with an unusable type."""


def _usable(column: str, dtype: T.DataType | None) -> bool:
    if dtype is None:
        return False
    if column == "id" or column.endswith("_id"):
        return isinstance(dtype, _INTEGER_TYPES + (T.StringType,))
    if column.endswith("_at") or column == "_export_timestamp":
        return isinstance(dtype, _TIME_TYPES)
    return isinstance(dtype, T.StringType)


def schema_report(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per required (table, column): presence, Spark SQL type name, usability."""
    rows = []
    for table in SOURCE_TABLES:
        fields = {f.name: f.dataType for f in schemas[table].fields}
        for column in REQUIRED_COLUMNS[table]:
            dtype = fields.get(column)
            rows.append(
                (
                    table,
                    column,
                    dtype is not None,
                    None if dtype is None else dtype.simpleString().lower(),
                    _usable(column, dtype),
                )
            )
    schema = "table_name string, column_name string, present boolean, data_type string, usable boolean"
    return spark.createDataFrame(rows, schema)


def read_source_schemas(spark: SparkSession, source_dir: str) -> dict[str, T.StructType]:
    """Schemas of the five sources, read from their Parquet footers only."""
    return {table: read_table(spark, source_dir, table).schema for table in SOURCE_TABLES}


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each source holds the columns the jobs read, with usable types."""
    return schema_report(spark, read_source_schemas(spark, source_dir))


def assert_sources_usable(spark: SparkSession, source_dir: str) -> None:
    """Raise :class:`SourceSchemaError` before any write when a required column is absent or unusable."""
    problems = []
    for table, schema in read_source_schemas(spark, source_dir).items():
        fields = {f.name: f.dataType for f in schema.fields}
        for column in REQUIRED_COLUMNS[table]:
            if not _usable(column, fields.get(column)):
                problems.append(f"{table}.{column}: {fields.get(column)}")
    if problems:
        raise SourceSchemaError("unusable source columns: " + ", ".join(problems))


# Equivalent DuckDB SQL for the schema check, over views named after the sources; the tests compare them.
# DuckDB type names are mapped to Spark SQL names for the column types the sources use.
SOURCE_SCHEMA_CHECK_SQL = (
    "WITH req(table_name, column_name) AS (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t in SOURCE_TABLES for c in REQUIRED_COLUMNS[t])
    + """),
cols AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS data_type
  FROM information_schema.columns)
SELECT r.table_name, r.column_name, c.data_type IS NOT NULL AS present, c.data_type,
       CASE WHEN c.data_type IS NULL THEN FALSE
            WHEN r.column_name = 'id' OR r.column_name LIKE '%\\_id' ESCAPE '\\'
              THEN c.data_type IN ('bigint', 'int', 'smallint', 'tinyint', 'string')
            WHEN r.column_name LIKE '%\\_at' ESCAPE '\\' OR r.column_name = '_export_timestamp'
              THEN c.data_type IN ('timestamp', 'timestamp_ntz')
            ELSE c.data_type = 'string' END AS usable
FROM req r LEFT JOIN cols c ON c.table_name = r.table_name AND c.column_name = r.column_name
"""
)
