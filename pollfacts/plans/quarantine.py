"""Setting aside source rows that the matching jobs could not use.

A poll without a target, or an event from an unknown source, silently matches nothing.  Here every row is tested against
the rules of its table.  Rows that break any go to one folder with the names of all rules that they break, to be
repaired at the source; all others go to a folder that the jobs can read in place of the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.sources.storage import path_exists, scratch_path
from pollfacts.sources.tables import (
    DIMENSION_TABLES,
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    TRANSACTION_SCHEDULES,
    read_table,
    table_path,
    write_parquet,
)

BROKEN_RULES = "broken_rules"
STATUSES = (K.COMPLETED, K.NO_DATA_FOUND, *K.FAILED_STATUSES, K.IN_PROGRESS)


def _unknown(code: Column, known: tuple[str, ...]) -> Column:
    return ~F.coalesce(code.isin(*known), F.lit(False))


def _missing(*names: str) -> Column:
    return F.coalesce(*names).isNull()


def _schedule_rules(entity: str) -> dict[str, Column]:
    return {
        "no_target": _missing("target_id"),
        "no_entity": _missing(entity),
        "unknown_channel": _unknown(F.upper("target_type"), tuple(K.SOURCE_SCOPES.values())),
        "after_export": F.col("created_at") > F.col("_export_timestamp"),
    }


def source_rules() -> dict[str, dict[str, Column]]:
    """Per table, each rule's name and the condition under which a row breaks it."""
    return {
        SESSIONS: {
            "no_target": _missing("terminal_id", "shipping_line_id"),
            "no_entity": _missing("transaction_id", "shipment_id"),
            "unknown_channel": _unknown(F.upper("context"), tuple(K.SOURCE_SCOPES.values())),
            "unknown_status": _unknown(F.col("status"), STATUSES),
            "after_export": F.col("created_at") > F.col("_export_timestamp"),
        },
        EVENTS: {
            "no_entity": _missing("transaction_id"),
            "unknown_source": _unknown(F.col("source"), tuple(K.SOURCE_SCOPES)),
            "no_target": K.event_target_id().isNull(),
        },
        TRANSACTION_SCHEDULES: _schedule_rules("transaction_id"),
        SHIPMENT_SCHEDULES: _schedule_rules("shipment_id"),
    }


def quarantine_sources(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Split the sources into ``<output_dir>/clean`` and ``<output_dir>/quarantine``; returns the breaches per rule.

    Rows keep all their columns and values; quarantined ones get ``broken_rules``.  Link and dimension tables are copied, so
    that ``clean`` is a complete source folder.  Earlier output is replaced.  Returns ``table_name, rule, row_count,
    broken_count``, with the rule ``any`` for rows that break at least one, counted from what was written.
    """
    clean_dir, broken_dir = f"{output_dir.rstrip('/')}/clean", f"{output_dir.rstrip('/')}/quarantine"
    report = []
    for table, rules in source_rules().items():
        rows = read_table(spark, source_dir, table)
        broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
        write_parquet(rows.where(F.size(broken) == 0), f"{clean_dir}/{table}")
        write_parquet(rows.withColumn(BROKEN_RULES, broken).where(F.size(BROKEN_RULES) > 0), f"{broken_dir}/{table}")
        aside = spark.read.parquet(f"{broken_dir}/{table}")
        counts = aside.agg(F.count("*").alias("any"), *[F.count_if(F.array_contains(BROKEN_RULES, rule)).alias(rule) for rule in rules]).first()
        n_rows = spark.read.parquet(f"{clean_dir}/{table}").count() + counts["any"]
        report += [(table, rule, n_rows, counts[rule]) for rule in (*rules, "any")]
    for table in (LINKS, *DIMENSION_TABLES):
        if path_exists(spark, table_path(spark, source_dir, table)):
            write_parquet(read_table(spark, source_dir, table), f"{clean_dir}/{table}")
    return spark.createDataFrame(report, "table_name string, rule string, row_count bigint, broken_count bigint")


def build_source_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The split into a fresh folder under the shared checkpoint folder."""
    return quarantine_sources(spark, source_dir, scratch_path(spark, "quarantine"))
