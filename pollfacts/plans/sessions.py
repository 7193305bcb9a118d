"""Session-level jobs: normalised sessions, usable sessions, and sessions expanded to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.operators.fanout import expand_sessions
from pollfacts.sources.tables import LINKS, SESSIONS, read_table, write_parquet

SESSION_COLUMNS = (
    "id",
    "created_at",
    "context",
    "status",
    "terminal_id",
    "shipping_line_id",
    "transaction_id",
    "shipment_id",
    "_export_timestamp",
)


def normalized_sessions(sessions: DataFrame) -> DataFrame:
    """Every session row with its resolved target and entity and its success markers."""
    done = F.col("status") == F.lit(K.COMPLETED)
    return sessions.select(
        "id",
        "created_at",
        "context",
        "status",
        K.target_type().alias("target_type"),
        K.target_id().alias("target_id"),
        K.entity_type().alias("entity_type"),
        K.entity_id().alias("entity_id"),
        F.when(done, F.col("id")).alias("successful_id"),
        F.when(done, F.col("created_at")).alias("successful_created_at"),
        "_export_timestamp",
    )


def usable_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that reached a verdict ('COMPLETED' or 'NO_DATA_FOUND'), unchanged."""
    return sessions.where(F.col("status").isin(*K.USABLE_STATUSES)).select(*SESSION_COLUMNS)


def transaction_sessions(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """One row per session row and covered transaction (see :func:`expand_sessions`)."""
    return expand_sessions(sessions, links).select(
        "created_at",
        "id",
        "context",
        "status",
        K.target_id().alias("target_id"),
        "transaction_id",
        "derived_from_shipment",
    )


def build_normalized_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalized_sessions(read_table(spark, source_dir, SESSIONS))


def build_usable_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return usable_sessions(read_table(spark, source_dir, SESSIONS))


def build_transaction_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_sessions(read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS))


def write_transaction_sessions(spark: SparkSession, source_dir: str, output_path: str) -> int:
    """Write the expanded sessions, replacing earlier output, and return the rows written."""
    df = build_transaction_sessions(spark, source_dir)
    write_parquet(df, output_path, "overwrite")
    return spark.read.parquet(output_path).count()


# Equivalent DuckDB SQL for the jobs above, over views named after the sources; the tests compare them.
USABLE_SESSIONS_SQL = """
SELECT id, created_at, context, status, terminal_id, shipping_line_id, transaction_id, shipment_id,
       _export_timestamp
FROM polling_sessions WHERE status IN ('COMPLETED', 'NO_DATA_FOUND')
"""

TRANSACTION_SESSIONS_SQL = """
SELECT s.created_at, s.id, s.context, s.status, COALESCE(s.terminal_id, s.shipping_line_id) AS target_id,
       s.transaction_id, CAST(NULL AS BIGINT) AS derived_from_shipment
FROM polling_sessions s WHERE s.transaction_id IS NOT NULL
UNION ALL
SELECT s.created_at, s.id, s.context, s.status, COALESCE(s.terminal_id, s.shipping_line_id) AS target_id,
       l.containertransaction_id AS transaction_id, s.shipment_id AS derived_from_shipment
FROM polling_sessions s LEFT JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
WHERE s.transaction_id IS NULL
"""
