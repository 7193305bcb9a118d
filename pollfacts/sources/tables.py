"""Reading the source exports and writing fact tables as Parquet.

Each source is a Parquet folder (or single file) under one source directory,
named after the table.  Schemas come from the Parquet footers and columns are
bound by name; :mod:`pollfacts.sources.schemas` checks the columns the jobs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollfacts.sources.storage import path_exists

SESSIONS = "polling_sessions"
LINKS = "shipment_transactions"
EVENTS = "container_events"
TRANSACTION_SCHEDULES = "transaction_refresh_schedules"
SHIPMENT_SCHEDULES = "shipment_refresh_schedules"
TRANSACTION_SCHEDULE_HISTORY = "transaction_refresh_schedule_history"
SHIPMENT_SCHEDULE_HISTORY = "shipment_refresh_schedule_history"
TERMINALS = "terminals"
SHIPPING_LINES = "shipping_lines"

SOURCE_TABLES = (SESSIONS, LINKS, EVENTS, TRANSACTION_SCHEDULES, SHIPMENT_SCHEDULES)
DIMENSION_TABLES = (TERMINALS, SHIPPING_LINES)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of a source table: ``<dir>/<name>.parquet`` unless only a folder ``<dir>/<name>`` exists."""
    base = source_dir.rstrip("/")
    folder, table = f"{base}/{name}", f"{base}/{name}.parquet"
    return folder if not path_exists(spark, table) and path_exists(spark, folder) else table


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read every Parquet file of one source as a single table, without schema merging."""
    return spark.read.parquet(table_path(spark, source_dir, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a fact table as an unpartitioned Parquet folder.

    ``mode='overwrite'`` replaces earlier output, so a rerun after a stop gives
    the same rows; ``mode='errorifexists'`` fails if the folder exists.
    """
    df.write.mode(mode).parquet(path)
