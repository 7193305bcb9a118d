"""Data-quality and coverage reports over the raw exports.

Repeated session exports, status changes between exports, duplicate links,
shipments the link table does not know, link coverage, and polling gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.functions.time import micros, seconds_between
from pollfacts.operators.fanout import expand_sessions
from pollfacts.operators.skew import ROWS_PER_SPLIT, deal, gather, materialized_hot_keys, split_by_time
from pollfacts.plans.sessions import SESSION_COLUMNS
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import LINKS, SESSIONS, SHIPMENT_SCHEDULES, read_table


def repeated_session_ids(sessions: DataFrame) -> DataFrame:
    """Session ids on two or more rows: rows, distinct versions, statuses and latest export."""
    versions = sessions.groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    out = versions.groupBy("id").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        # The status vocabulary is small, so the set per id is bounded.
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max("_export_timestamp").alias("latest_export"),
    )
    return out.where(F.col("row_count") >= 2)


def session_status_changes(sessions: DataFrame) -> DataFrame:
    """Session ids whose rows disagree on status (NULL a value), with first and last exported status."""
    # All rows of an id meet before any are counted.  Most ids have a single row, so counting where the rows are read
    # would only keep them all in memory.
    together = deal(sessions.select("id", "status", "_export_timestamp"), "id")
    per_status = together.groupBy("id", "status").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_export_timestamp").alias("_first"),
        F.max("_export_timestamp").alias("_last"),
    )
    out = per_status.groupBy("id").agg(
        F.sum("_rows").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_statuses"),
        F.min("_first").alias("first_export"),
        F.max("_last").alias("last_export"),
        F.min_by(F.struct("status"), F.col("_first")).alias("_fs"),
        F.max_by(F.struct("status"), F.col("_last")).alias("_ls"),
    )
    return out.where(F.col("distinct_statuses") >= 2).select(
        "id",
        F.col("_fs")["status"].alias("first_status"),
        F.col("_ls")["status"].alias("last_status"),
        "first_export",
        "last_export",
        "copies",
        "distinct_statuses",
    )


def current_version_order() -> Column:
    """Order of a session's exported versions: latest export first, then a final status over 'IN_PROGRESS'."""
    final = F.coalesce(F.col("status") != F.lit(K.IN_PROGRESS), F.lit(True)).cast("int")
    return F.struct(F.col("_export_timestamp").alias("e"), final.alias("f"))


def latest_session_state(sessions: DataFrame) -> DataFrame:
    """One current row per session id: the latest export, a final status beating 'IN_PROGRESS'."""
    row = F.struct(*SESSION_COLUMNS)
    out = sessions.groupBy("id").agg(F.max_by(row, current_version_order()).alias("_r"))
    return out.select(*[F.col("_r")[c].alias(c) for c in SESSION_COLUMNS])


def duplicate_links(links: DataFrame) -> DataFrame:
    """(shipment, transaction) pairs linked on two or more rows."""
    out = links.groupBy("shipment_id", "containertransaction_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_link_ids"),
        F.min("created_at").alias("first_linked_at"),
        F.max("created_at").alias("last_linked_at"),
    )
    return out.where(F.col("row_count") >= 2)


def unlinked_shipments(sessions: DataFrame, shipment_schedules: DataFrame, links: DataFrame) -> DataFrame:
    """Shipments named by shipment-level sessions or shipment schedules but absent from the links."""
    polled = (
        sessions.where(F.col("transaction_id").isNull() & F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.count_distinct("id").alias("session_count"), F.max("created_at").alias("last_session_on"))
    )
    scheduled = (
        shipment_schedules.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("schedule_count"))
    )
    named = polled.join(scheduled, "shipment_id", "full")
    known = links.select("shipment_id").distinct()
    return named.join(known, "shipment_id", "left_anti").select(
        "shipment_id",
        F.coalesce(F.col("session_count"), F.lit(0)).cast("long").alias("session_count"),
        F.coalesce(F.col("schedule_count"), F.lit(0)).cast("long").alias("schedule_count"),
        "last_session_on",
    )


def shipment_coverage(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Per linked shipment: links, linked transactions, how many were polled and succeeded, shipment-level sessions."""
    per_tx = (
        expand_sessions(sessions, links)
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.when(F.col("status") == F.lit(K.COMPLETED), 1).otherwise(0)).alias("_ok"))
    )
    pairs = links.select("shipment_id", F.col("containertransaction_id").alias("transaction_id")).distinct()
    covered = (
        pairs.join(per_tx, "transaction_id", "left")
        .groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("linked_transactions"),
            F.count("_ok").alias("polled_transactions"),
            F.count(F.when(F.col("_ok") == 1, F.lit(1))).alias("succeeded_transactions"),
        )
    )
    rows = links.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("link_rows"))
    shipment_level = (
        sessions.where(F.col("transaction_id").isNull() & F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.count_distinct("id").alias("shipment_level_sessions"))
    )
    return (
        rows.join(covered, "shipment_id", "left")
        .join(shipment_level, "shipment_id", "left")
        .select(
            "shipment_id",
            "link_rows",
            "linked_transactions",
            "polled_transactions",
            "succeeded_transactions",
            F.coalesce(F.col("shipment_level_sessions"), F.lit(0)).cast("long").alias("shipment_level_sessions"),
        )
    )


def polling_gaps(
    sessions: DataFrame,
    links: DataFrame,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Per (transaction, target, channel) of usable polls: poll times, longest and mean gap in seconds.

    Gaps are between consecutive distinct poll times.  Hot keys are cut into
    time buckets; the first gap of a bucket reaches back to the last time of
    the earlier buckets.
    """
    keys = ("transaction_id", "target_id", "context")
    usable = sessions.where(F.col("status").isin(*K.USABLE_STATUSES))
    times = (
        expand_sessions(usable, links)
        .select("transaction_id", K.target_id().alias("target_id"), "context", "created_at")
        .where(F.col("transaction_id").isNotNull() & F.col("target_id").isNotNull() & F.col("context").isNotNull())
        .distinct()
        .withColumn("_t", micros("created_at"))
    )
    tl, split = split_by_time(times, keys, "_t", rows_per_split)
    w = Window.partitionBy(*keys, "_split", "_bucket").orderBy("_t")
    tl = tl.withColumn("_prev", F.lag("created_at").over(w))
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        tl.where(F.col("_split"))
        .groupBy(*keys, "_bucket")
        .agg(F.max("created_at").alias("_bucket_last"))
        .withColumn("_carry_last", F.max("_bucket_last").over(prior))
        .select(*keys, "_bucket", F.lit(True).alias("_split"), "_carry_last")
    )
    if split:
        tl = tl.join(carry, [*keys, "_split", "_bucket"], "left")
    else:
        tl = tl.withColumn("_carry_last", F.lit(None).cast(tl.schema["created_at"].dataType))
    gap = seconds_between(F.coalesce(F.col("_prev"), F.col("_carry_last")), F.col("created_at"))
    return (
        tl.withColumn("_gap", gap)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("poll_count"),
            F.max("_gap").alias("max_gap_seconds"),
            F.avg(F.col("_gap").cast("double")).alias("mean_gap_seconds"),
            F.min("created_at").alias("first_poll_at"),
            F.max("created_at").alias("last_poll_at"),
        )
    )


# --- source-level entry points -------------------------------------------------


def build_repeated_session_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_session_ids(read_table(spark, source_dir, SESSIONS))


def build_session_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_status_changes(read_table(spark, source_dir, SESSIONS))


def build_latest_session_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_session_state(read_table(spark, source_dir, SESSIONS))


def build_duplicate_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_links(read_table(spark, source_dir, LINKS))


def build_unlinked_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return unlinked_shipments(
        read_table(spark, source_dir, SESSIONS),
        read_table(spark, source_dir, SHIPMENT_SCHEDULES),
        read_table(spark, source_dir, LINKS),
    )


def build_shipment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipment_coverage(read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS))


def build_polling_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return polling_gaps(read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS))


# --- equivalent DuckDB SQL, compared with the jobs by the tests ----------------

DUPLICATE_LINKS_SQL = """
SELECT shipment_id, containertransaction_id, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_link_ids,
       MIN(created_at) AS first_linked_at, MAX(created_at) AS last_linked_at
FROM shipment_transactions GROUP BY ALL HAVING COUNT(*) >= 2
"""

UNLINKED_SHIPMENTS_SQL = """
WITH n AS (
  SELECT shipment_id FROM polling_sessions WHERE transaction_id IS NULL AND shipment_id IS NOT NULL
  UNION SELECT shipment_id FROM shipment_refresh_schedules WHERE shipment_id IS NOT NULL)
SELECT n.shipment_id,
       (SELECT COUNT(DISTINCT id) FROM polling_sessions s
         WHERE s.shipment_id = n.shipment_id AND s.transaction_id IS NULL) AS session_count,
       (SELECT COUNT(*) FROM shipment_refresh_schedules r WHERE r.shipment_id = n.shipment_id) AS schedule_count,
       (SELECT MAX(created_at) FROM polling_sessions s
         WHERE s.shipment_id = n.shipment_id AND s.transaction_id IS NULL) AS last_session_on
FROM n WHERE n.shipment_id NOT IN (SELECT shipment_id FROM shipment_transactions)
"""

POLLING_GAPS_SQL = """
WITH e AS (
  SELECT s.created_at, s.context, COALESCE(s.terminal_id, s.shipping_line_id) AS target_id, s.transaction_id
  FROM polling_sessions s WHERE s.transaction_id IS NOT NULL AND s.status IN ('COMPLETED', 'NO_DATA_FOUND')
  UNION ALL
  SELECT s.created_at, s.context, COALESCE(s.terminal_id, s.shipping_line_id), l.containertransaction_id
  FROM polling_sessions s LEFT JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
  WHERE s.transaction_id IS NULL AND s.status IN ('COMPLETED', 'NO_DATA_FOUND')),
d AS (
  SELECT DISTINCT transaction_id, target_id, context, created_at FROM e
  WHERE transaction_id IS NOT NULL AND target_id IS NOT NULL AND context IS NOT NULL),
g AS (
  SELECT *, CAST(TRUNC((epoch_us(created_at) - epoch_us(LAG(created_at) OVER (
              PARTITION BY transaction_id, target_id, context ORDER BY created_at))) / 1000000.0) AS BIGINT) AS gap
  FROM d)
SELECT transaction_id, target_id, context, COUNT(*) AS poll_count, MAX(gap) AS max_gap_seconds,
       AVG(gap) AS mean_gap_seconds, MIN(created_at) AS first_poll_at, MAX(created_at) AS last_poll_at
FROM g GROUP BY ALL
"""


REPEATED_SESSION_IDS_SQL = """
SELECT id, COUNT(*) AS row_count,
       COUNT(DISTINCT (id, created_at, context, status, terminal_id, shipping_line_id, transaction_id, shipment_id,
                       _export_timestamp)) AS distinct_versions,
       list_sort(list_distinct(list(status))) AS statuses, MAX(_export_timestamp) AS latest_export
FROM polling_sessions GROUP BY id HAVING COUNT(*) >= 2
"""

SHIPMENT_COVERAGE_SQL = """
WITH e AS (
  SELECT s.transaction_id, s.status FROM polling_sessions s WHERE s.transaction_id IS NOT NULL
  UNION ALL
  SELECT l.containertransaction_id, s.status
  FROM polling_sessions s JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
  WHERE s.transaction_id IS NULL),
t AS (SELECT transaction_id, MAX(CASE WHEN status = 'COMPLETED' THEN 1 ELSE 0 END) AS ok FROM e GROUP BY 1),
lk AS (SELECT DISTINCT shipment_id, containertransaction_id FROM shipment_transactions)
SELECT x.shipment_id,
       (SELECT COUNT(*) FROM shipment_transactions l WHERE l.shipment_id = x.shipment_id) AS link_rows,
       COUNT(*) AS linked_transactions, COUNT(t.ok) AS polled_transactions,
       COUNT(CASE WHEN t.ok = 1 THEN 1 END) AS succeeded_transactions,
       (SELECT COUNT(DISTINCT s.id) FROM polling_sessions s
         WHERE s.shipment_id = x.shipment_id AND s.transaction_id IS NULL) AS shipment_level_sessions
FROM lk x LEFT JOIN t ON t.transaction_id = x.containertransaction_id
GROUP BY x.shipment_id
"""


def session_outcome_streaks(
    sessions: DataFrame,
    links: DataFrame,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Per (transaction, target, channel): the longest run of consecutive polls without a success.

    Polls are sessions expanded to transactions, in (created_at, id) order.  A
    session that was exported or linked several times is one poll, with the time
    and outcome of its newest export (a success, if that has both).  A run is a
    maximal sequence of polls whose status is not exactly
    'COMPLETED' (failures, no data, in progress, unknown).  Each poll gets the
    number of successes before it (a running count; hot keys add a carry from
    their earlier time buckets), and the rows of one run share that number, so
    runs are plain groups.  Returns the longest run's length and last poll,
    the trailing run still open at the newest poll, and the poll count.
    """
    keys = ("transaction_id", "target_id", "context")
    state = F.struct("_export_timestamp", K.is_completed().cast("int").alias("_ok"), "created_at")
    rows = (
        expand_sessions(sessions, links)
        .select("transaction_id", K.target_id().alias("target_id"), "context", "id", state.alias("state"))
        .where(F.col("transaction_id").isNotNull() & F.col("target_id").isNotNull() & F.col("context").isNotNull())
        .groupBy(*keys, "id")
        .agg(F.max("state").alias("state"))
        .select(*keys, "id", "state.created_at", "state._ok", micros("state.created_at").alias("_t"))
    )
    # Written once, because both the search for hot keys and the time line read them.
    path = scratch_path(sessions.sparkSession, "polls")
    rows.write.parquet(path)
    rows = sessions.sparkSession.read.parquet(path)
    tl, split = split_by_time(rows, keys, "_t", rows_per_split, materialized_hot_keys(rows, keys, rows_per_split, "_t"))
    tl = gather(tl, keys, split)
    w = (
        Window.partitionBy(*keys, "_split", "_bucket")
        .orderBy("_t", "id", "_ok")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tl = tl.withColumn("_before", F.coalesce(F.sum("_ok").over(w), F.lit(0)))
    if split:
        prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        carry = (
            tl.where(F.col("_split"))
            .groupBy(*keys, "_bucket")
            .agg(F.sum("_ok").alias("_bucket_ok"))
            .withColumn("_carry", F.sum("_bucket_ok").over(prior))
            .select(*keys, "_bucket", F.lit(True).alias("_split"), "_carry")
        )
        tl = tl.join(carry, [*keys, "_split", "_bucket"], "left")
    else:
        tl = tl.withColumn("_carry", F.lit(None).cast("long"))
    tl = tl.withColumn("_run", F.col("_before") + F.coalesce(F.col("_carry"), F.lit(0)))
    runs = (
        tl.where(F.col("_ok") == 0)
        .groupBy(*keys, "_run")
        .agg(F.count(F.lit(1)).alias("_len"), F.max(F.struct("created_at", "id")).alias("_end"))
    )
    per_key = tl.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("poll_count"),
        F.sum("_ok").cast("long").alias("successful_poll_count"),
        F.max("created_at").alias("last_poll_at"),
    )
    longest = runs.groupBy(*keys).agg(
        F.max_by(F.struct("_len", "_end"), F.struct("_len", "_end")).alias("_longest"),
        F.max_by("_len", "_run").alias("_trailing_len"),
        F.max("_run").alias("_trailing_run"),
    )
    out = per_key.join(longest, list(keys), "left")
    # The run with the highest success count is still open only if no success came after it.
    open_run = F.col("_trailing_run") == F.col("successful_poll_count")
    return out.select(
        *keys,
        "poll_count",
        "successful_poll_count",
        F.coalesce(F.col("_longest")["_len"], F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_longest")["_end"]["created_at"].alias("longest_streak_ended_at"),
        F.when(open_run, F.col("_trailing_len")).otherwise(F.lit(0)).cast("long").alias("current_streak"),
        "last_poll_at",
    )


def build_session_outcome_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_outcome_streaks(read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS))


SESSION_OUTCOME_STREAKS_SQL = """
WITH e AS (
  SELECT s.id, s.created_at, s.status, s.context, COALESCE(s.terminal_id, s.shipping_line_id) AS target_id,
         s.transaction_id, s._export_timestamp
  FROM polling_sessions s WHERE s.transaction_id IS NOT NULL
  UNION ALL
  SELECT s.id, s.created_at, s.status, s.context, COALESCE(s.terminal_id, s.shipping_line_id),
         l.containertransaction_id, s._export_timestamp
  FROM polling_sessions s JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
  WHERE s.transaction_id IS NULL),
k AS (
  SELECT *, CASE WHEN status = 'COMPLETED' THEN 1 ELSE 0 END AS ok FROM e
  WHERE transaction_id IS NOT NULL AND target_id IS NOT NULL AND context IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id, target_id, context, id
                             ORDER BY _export_timestamp DESC, ok DESC, created_at DESC) = 1),
r AS (
  SELECT *, COALESCE(SUM(ok) OVER (PARTITION BY transaction_id, target_id, context ORDER BY created_at, id, ok
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM k),
runs AS (
  SELECT transaction_id, target_id, context, run, COUNT(*) AS len, MAX(created_at) AS ended
  FROM r WHERE ok = 0 GROUP BY ALL),
pk AS (
  SELECT transaction_id, target_id, context, COUNT(*) AS poll_count, SUM(ok) AS successful_poll_count,
         MAX(created_at) AS last_poll_at
  FROM k GROUP BY ALL),
best AS (
  SELECT transaction_id, target_id, context, arg_max(len, (len, ended)) AS longest_streak,
         arg_max(ended, (len, ended)) AS longest_streak_ended_at, arg_max(len, run) AS trailing_len,
         MAX(run) AS trailing_run
  FROM runs GROUP BY ALL)
SELECT pk.transaction_id, pk.target_id, pk.context, pk.poll_count, pk.successful_poll_count,
       COALESCE(best.longest_streak, 0) AS longest_streak, best.longest_streak_ended_at,
       CASE WHEN best.trailing_run = pk.successful_poll_count THEN best.trailing_len ELSE 0 END AS current_streak,
       pk.last_poll_at
FROM pk LEFT JOIN best ON best.transaction_id = pk.transaction_id AND best.target_id = pk.target_id
                      AND best.context = pk.context
"""
