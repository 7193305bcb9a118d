"""Reports across the sources of one container: its whole story in order, and which channel tells its news first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.functions.time import MICROS_PER_SECOND, micros
from pollfacts.operators.ranking import number_rows
from pollfacts.plans.schedules import unified_schedules
from pollfacts.plans.sessions import transaction_sessions
from pollfacts.sources.tables import (
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    TRANSACTION_SCHEDULES,
    read_table,
)

CHANNELS = tuple(dict.fromkeys(K.SOURCE_SCOPES.values()))


def transaction_timeline(
    sessions: DataFrame,
    links: DataFrame,
    events: DataFrame,
    transaction_schedules: DataFrame,
    shipment_schedules: DataFrame,
) -> DataFrame:
    """Polls, events and schedule changes of each transaction, numbered from 1 in the order in which they happened.

    Shipment-level polls and schedules count for every linked transaction.  Equal entries count once, so repeated
    rows and links leave no trace; rows without a transaction are left out.  A transaction of any size is
    numbered in parallel (:func:`number_rows`).
    """

    def entries(rows: DataFrame, kind: Column, at: str, entry_id: str, channel: Column, target: Column | str, detail: str) -> DataFrame:
        return rows.select(
            "transaction_id",
            F.col(at).alias("happened_at"),
            kind.alias("entry_kind"),
            F.col(entry_id).alias("entry_id"),
            F.upper(channel).alias("channel"),
            (F.col(target) if isinstance(target, str) else target).alias("target_id"),
            F.col(detail).alias("detail"),
        )

    schedules = unified_schedules(transaction_schedules, shipment_schedules, links)
    began = F.concat("schedule_kind", F.lit("_schedule_created"))
    ended = F.concat("schedule_kind", F.lit("_schedule_ended"))
    asked = F.col("target_type")
    parts = [
        entries(transaction_sessions(sessions, links), F.lit("poll"), "created_at", "id", F.col("context"), "target_id", "status"),
        entries(events, F.lit("event"), "created_at", "id", K.event_scope(), K.event_target_id(), "event_code"),
        entries(schedules, began, "created_at", "schedule_id", asked, "target_id", "search_type"),
        entries(schedules.where("terminated_at is not null"), ended, "terminated_at", "schedule_id", asked, "target_id", "termination_code"),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    order = ["happened_at", "entry_kind", "entry_id", "channel", "target_id", "detail"]
    numbered = number_rows(every.where("transaction_id is not null").distinct(), ["transaction_id"], order)
    return numbered.select("transaction_id", (F.col("position") + 1).alias("position"), *order)


def milestone_first_channel(events: DataFrame) -> DataFrame:
    """Per event code and channel: milestones reported, alone or first among several channels, and the mean lag.

    A milestone is one event code of one transaction, and a channel reports it with its earliest row.  The earliest
    report of every channel comes from one aggregation into one row per milestone, where the few channels are compared.
    """
    scope = K.event_scope()
    reports = F.array(
        *[F.struct(F.lit(c).alias("channel"), F.min(F.when(scope == c, micros("created_at"))).alias("t")) for c in CHANNELS]
    )
    milestones = (
        events.where(scope.isNotNull() & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "event_code")
        .agg(reports.alias("reports"))
        .select("event_code", F.filter("reports", lambda r: r["t"].isNotNull()).alias("reports"))
    )
    told = milestones.select(
        "event_code", F.array_min("reports.t").alias("first"), (F.size("reports") > 1).alias("shared"), F.inline("reports")
    )
    lag = F.when(F.col("shared"), F.col("t") - F.col("first"))
    return told.groupBy("event_code", "channel").agg(
        F.count("*").alias("milestone_count"),
        F.count(F.when(~F.col("shared"), 1)).alias("alone_count"),
        F.count(F.when(lag == 0, 1)).alias("first_count"),
        # Whole microseconds are summed, so that the mean does not depend on the order of the rows.
        F.try_divide(F.sum(lag).cast("double"), F.count(lag) * F.lit(float(MICROS_PER_SECOND))).alias("mean_lag_seconds"),
    )


def build_transaction_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = (SESSIONS, LINKS, EVENTS, TRANSACTION_SCHEDULES, SHIPMENT_SCHEDULES)
    return transaction_timeline(*[read_table(spark, source_dir, name) for name in tables])


def build_milestone_first_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return milestone_first_channel(read_table(spark, source_dir, EVENTS))
