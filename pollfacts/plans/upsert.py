"""Incremental maintenance of fact tables: merge new exports instead of rebuilding.

* Session activity keeps a *ledger* with one row per (activity group, session
  id) beside the facts.  Distinct counts cannot be merged from counts alone
  (a session id may occur in both the stored and the new export), but they
  can from the ledger: merging unions the ledger with the new export's
  ledger rows, folds them per (group, id), and re-aggregates the groups.
  Merging the same batch again folds identical rows and changes nothing.
* Event timeliness is keyed by event id: a batch of events is credited
  against the whole session history, then inserted or replaces stored rows
  with the same id.

Stored tables are append-only delta logs with periodic compaction
(:class:`pollfacts.sources.storage.DeltaLog`): a merge writes only its own
rows, a stop at any point leaves the earlier merges readable, and rerunning a
merge folds to the same result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.plans.activity import ACTIVITY_KEYS
from pollfacts.plans.sessions import normalized_sessions
from pollfacts.plans.timeliness import event_timeliness
from pollfacts.sources.storage import DeltaLog, scratch_path
from pollfacts.sources.tables import EVENTS, LINKS, SESSIONS, read_table

# Events created before this instant form the stored base; later ones are merged into it.
EVENT_BASE_BEFORE = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)


def activity_ledger(sessions: DataFrame) -> DataFrame:
    """One row per (activity group, session id) with the session's success flag and times."""
    norm = normalized_sessions(sessions)
    ok = F.col("status") == F.lit(K.COMPLETED)
    return norm.groupBy(*ACTIVITY_KEYS, "id").agg(
        F.max(F.when(ok, 1).otherwise(0)).alias("ok"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.min("successful_created_at").alias("first_ok"),
        F.max("successful_created_at").alias("last_ok"),
    )


def fold_ledger(ledger: DataFrame) -> DataFrame:
    """Fold ledger rows of the same (group, id) into one."""
    return ledger.groupBy(*ACTIVITY_KEYS, "id").agg(
        F.max("ok").alias("ok"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("first_ok").alias("first_ok"),
        F.max("last_ok").alias("last_ok"),
    )


def activity_from_ledger(ledger: DataFrame) -> DataFrame:
    """The session-activity facts of a folded ledger."""
    return ledger.groupBy(*ACTIVITY_KEYS).agg(
        F.count(F.lit(1)).alias("scraping_session_count"),
        F.sum("ok").cast("long").alias("successful_scraping_session_count"),
        F.min("first").alias("first_session_on"),
        F.min("first_ok").alias("first_successful_session_on"),
        F.max("last").alias("last_session_on"),
        F.max("last_ok").alias("last_successful_session_on"),
    )


class SessionActivityStore:
    """Session-activity facts kept current by merging session exports.

    Each merge appends the export's ledger rows to a :class:`DeltaLog`; the
    ledger is folded per (group, session id) on read.  A merge costs the size
    of the export, and merging the same export again folds to the same ledger.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = DeltaLog(spark, f"{root}/ledger", fold_ledger)

    def build(self, sessions: DataFrame) -> None:
        self.merge(sessions)

    def merge(self, batch: DataFrame) -> None:
        self.ledger.append(activity_ledger(batch), self.ledger.next_batch_id())

    def facts(self) -> DataFrame:
        return activity_from_ledger(self.ledger.read())


def newest_per_event_id(rows: DataFrame) -> DataFrame:
    """Per event id, the row of the newest merge (``_v``); rows sharing an id are copies."""
    newest = rows.groupBy("id").agg(F.max("_v").alias("_newest_v"))
    kept = rows.join(newest, "id").where(F.col("_v") == F.col("_newest_v")).drop("_newest_v")
    return kept.dropDuplicates(["id"])


class EventTimelinessStore:
    """Event-timeliness facts kept current by merging newly recorded events by event id.

    Each merge credits its events against the whole session history and
    appends them, tagged with the merge number, to a :class:`DeltaLog`; the
    newest merge wins per event id on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = DeltaLog(spark, root, newest_per_event_id)

    def build(self, events: DataFrame, sessions: DataFrame, links: DataFrame) -> None:
        self.merge(events, sessions, links)

    def merge(self, events: DataFrame, sessions: DataFrame, links: DataFrame) -> None:
        version = self.table.next_batch_id()
        rows = event_timeliness(events, sessions, links).withColumn("_v", F.lit(version))
        self.table.append(rows, version)

    def facts(self) -> DataFrame:
        return self.table.read().drop("_v")


def session_activity_upsert(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Store facts from the earliest export, merge every later export, and return the merged facts."""
    first_export = sessions.select(F.min("_export_timestamp")).scalar()
    base = sessions.where(F.col("_export_timestamp") == first_export)
    batch = sessions.where(~(F.col("_export_timestamp") == first_export))
    store = SessionActivityStore(spark, root)
    store.build(base)
    store.merge(batch)
    return store.facts()


def event_timeliness_upsert(
    spark: SparkSession,
    events: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    root: str,
    base_before: _dt.datetime = EVENT_BASE_BEFORE,
) -> DataFrame:
    """Store facts for events before ``base_before``, merge the later ones by id, return the result."""
    cut = F.lit(base_before).cast("timestamp")
    store = EventTimelinessStore(spark, root)
    store.build(events.where(F.col("created_at") < cut), sessions, links)
    store.merge(events.where(~(F.col("created_at") < cut)), sessions, links)
    return store.facts()


def build_session_activity_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    sessions = read_table(spark, source_dir, SESSIONS)
    return session_activity_upsert(spark, sessions, scratch_path(spark, "session-activity-store"))


def build_event_timeliness_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_timeliness_upsert(
        spark,
        read_table(spark, source_dir, EVENTS),
        read_table(spark, source_dir, SESSIONS),
        read_table(spark, source_dir, LINKS),
        scratch_path(spark, "event-timeliness-store"),
    )

