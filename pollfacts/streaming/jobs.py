"""Structured Streaming versions of the fact jobs.

Sessions and events are read as file streams with declared schemas, and
every job is exactly-once across stops and restarts: the stream checkpoint
records which files each micro-batch read, and each batch writes its output
under its own batch id, so a replayed batch replaces what it wrote before.

* Group facts (session activity, daily volume, refresh facts) are exact
  distinct counts: a batch's rows are stored, and the groups it touches are
  counted again from their stored rows (:mod:`pollfacts.streaming.state`).
  Nothing stays in the executors' memory between batches.
* Current session state logs each batch's best versions and folds them with
  the same choice rule, so arrival order does not matter.
* Event crediting needs sessions that may arrive after the events they
  precede, so raw rows are kept per batch and only the (transaction, target,
  channel) keys a batch touches are credited again.

No watermark discards state, so late rows are never dropped.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollfacts.functions.time import utc_day
from pollfacts.operators.asof import all_history_boundaries, newest_two_candidates
from pollfacts.plans import schedules as SCH
from pollfacts.plans.activity import ACTIVITY_KEYS, activity_of_normalized, volume_per_day
from pollfacts.plans.quality import latest_session_state
from pollfacts.plans.sessions import SESSION_COLUMNS, normalized_sessions, transaction_sessions
from pollfacts.functions.time import lookback_cutoff
from pollfacts.plans.timeliness import (
    KEYS as EVENT_KEYS,
    REPORT_AS_OF,
    candidate_hot_keys,
    keyed_events,
    null_boundaries,
    usable_candidates,
)
from pollfacts.sources.schemas import EVENT_SCHEMA, SESSION_SCHEMA
from pollfacts.sources.storage import DeltaLog, hadoop_path, path_exists, scratch_path
from pollfacts.streaming.state import RecountedFacts, rows_of_keys
from pollfacts.sources.tables import (
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    TRANSACTION_SCHEDULES,
    read_table,
    table_path,
)


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A file-stream path for a source: its folder, or a glob matching exactly its single file."""
    path = table_path(spark, source_dir, name)
    target, fs = hadoop_path(spark, path)
    if fs.getFileStatus(target).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType, files_per_batch: int = 100):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(spark, source_dir, name))
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process every available input file in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- sessions expanded to transactions (append-only) --------------------------


def streaming_transaction_sessions(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Append expanded sessions to a Parquet table as session files arrive; returns that table."""
    sessions = read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA)
    links = read_table(spark, source_dir, LINKS)
    out = f"{root}/transaction_sessions"
    query = (
        transaction_sessions(sessions, links)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


# --- group facts recounted per touched group ------------------------------------


def _run_recount_job(stream: DataFrame, root: str, facts: RecountedFacts) -> DataFrame:
    run_until_caught_up(stream, f"{root}/checkpoint", facts)
    return facts.read()


def streaming_session_activity(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Session activity, updated per micro-batch for the groups that it touches."""
    norm = normalized_sessions(read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA))
    stream = norm.select(*ACTIVITY_KEYS, "id", "status", "created_at", "successful_created_at")
    facts = RecountedFacts(spark, root, ACTIVITY_KEYS, lambda rows, _: activity_of_normalized(rows))
    return _run_recount_job(stream, root, facts)


_VOLUME_KEYS = ("day", "channel", "status")


def streaming_daily_polling_volume(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Sessions and rows per UTC day, channel and status, updated per micro-batch for the groups that it touches."""
    sessions = read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA)
    stream = sessions.select(utc_day("created_at").alias("day"), F.upper("context").alias("channel"), "status", "id")
    facts = RecountedFacts(spark, root, _VOLUME_KEYS, lambda rows, _: volume_per_day(rows))
    return _run_recount_job(stream, root, facts)


# --- current session state ---------------------------------------------------


def _run_delta_job(stream: DataFrame, checkpoint: str, log: DeltaLog, deltas_of) -> DataFrame:
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(deltas_of(batch), batch_id)

    run_until_caught_up(stream, checkpoint, sink)
    return log.read()


def streaming_latest_session_state(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """One current row per session id; each batch logs its own best versions, folded by the same rule."""
    log = DeltaLog(spark, f"{root}/state", latest_session_state)
    stream = read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA)
    return _run_delta_job(stream, f"{root}/checkpoint", log, lambda b: latest_session_state(b.select(*SESSION_COLUMNS)))


# --- refresh facts ------------------------------------------------------------


def streaming_refresh_facts(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Refresh facts maintained as sessions arrive, against fixed schedule and link tables.

    A batch stores its sessions under transaction, target and channel, and the
    schedules of the keys it touches read their counts again from the running
    totals of those keys; sessions and schedules are never paired.
    """
    links = read_table(spark, source_dir, LINKS)
    state = SCH.schedule_state(
        read_table(spark, source_dir, TRANSACTION_SCHEDULES), read_table(spark, source_dir, SHIPMENT_SCHEDULES), links
    )
    keyed = state.withColumns(
        {"_k_tx": F.col("transaction_id"), "_k_target": F.col("target_id"), "_k_channel": F.upper("target_type")}
    )

    def recount(polls: DataFrame, touched: DataFrame | None) -> DataFrame:
        schedules = state if touched is None else rows_of_keys(keyed, touched, SCH.MATCH_KEYS)
        return SCH.schedule_metrics(schedules, polls)

    sessions = read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA)
    stream = SCH.session_side(sessions, links).drop("session_context")
    metrics = _run_recount_job(stream, root, RecountedFacts(spark, root, SCH.MATCH_KEYS, recount, SCH.SCHEDULE_KEY))
    return SCH.facts_from_metrics(SCH.with_refresh_rate(metrics), state).select(*SCH.REFRESH_FACTS_COLUMNS)


# --- event timeliness and event facts ----------------------------------------


def _tagged_union(events: DataFrame, sessions: DataFrame) -> DataFrame:
    ev = events.drop("data")
    e_type = T.StructType([f for f in ev.schema.fields])
    s_type = sessions.schema
    e = ev.select(F.lit("e").alias("_src"), F.struct(*ev.columns).alias("_e"), F.lit(None).cast(s_type).alias("_s"))
    s = sessions.select(
        F.lit("s").alias("_src"), F.lit(None).cast(e_type).alias("_e"), F.struct(*sessions.columns).alias("_s")
    )
    return e.unionByName(s)


# Events and candidates are stored by a hash bucket of their key, so a batch
# reads back only the buckets of the keys it touched.
KEY_BUCKETS = 64


def _key_bucket() -> Column:
    return F.pmod(F.xxhash64(*EVENT_KEYS), F.lit(KEY_BUCKETS)).cast("int")


def _newest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per time-line key, the rows of the newest batch that credited it; unkeyed rows all stay."""
    keyed = F.col(EVENT_KEYS[0]).isNotNull()
    for k in EVENT_KEYS[1:]:
        keyed = keyed & F.col(k).isNotNull()
    credited = rows.where(keyed)
    newest = credited.groupBy(*EVENT_KEYS).agg(F.max("_v").alias("_newest_v"))
    kept = credited.join(newest, list(EVENT_KEYS)).where(F.col("_v") == F.col("_newest_v")).drop("_newest_v")
    return kept.unionByName(rows.where(~keyed))


class _EventCredit:
    """Credits events against all sessions seen so far, recomputing only the keys a batch touches.

    Each batch stores its matchable events and its candidate sessions
    (expanded through links) by key bucket, then credits every event of the
    keys it touched from the stored rows of those buckets only, and appends the
    result to a :class:`DeltaLog` whose fold keeps each key's newest result.
    Events that can never match are appended once with NULL boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, links: DataFrame, rule: str, as_of: _dt.date | None):
        self.spark, self.root, self.links, self.rule, self.as_of = spark, root, links, rule, as_of
        self.facts = DeltaLog(spark, f"{root}/facts", _newest_per_key)
        self.events_path = f"{root}/keyed_events"
        self.candidates_path = f"{root}/candidates"

    def _eligible(self):
        return None if self.rule == "all" else F.col("created_at") >= lookback_cutoff(self.as_of)

    def _store(self, rows: DataFrame, path: str, batch_id: int) -> None:
        # One file per bucket and batch; dynamic overwrite replaces only this batch's partitions,
        # so a replay does not duplicate rows.
        (
            rows.withColumn("_kb", _key_bucket())
            .withColumn("batch", F.lit(batch_id))
            .repartition("_kb")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_kb", "batch")
            .parquet(path)
        )

    def _stored(self, like: DataFrame, path: str, batch_id: int, buckets: list[int], touched: DataFrame) -> DataFrame:
        # With its schema given, a store that has no rows yet can be read too.
        schema = T.StructType([*like.schema]).add("_kb", "integer").add("batch", "integer")
        rows = self.spark.read.schema(schema).parquet(path).where((F.col("batch") <= batch_id) & F.col("_kb").isin(buckets))
        rows = rows.drop("_kb", "batch")
        # The first batch touches every key there is.
        return rows if batch_id == 0 else rows.join(touched, list(EVENT_KEYS), "left_semi")

    def _credit(self, events: DataFrame, cands: DataFrame, columns: list[str], batch_id: int) -> DataFrame:
        # The candidates are stored already, so their hot keys are found without writing the time line.
        hot = candidate_hot_keys(cands)
        if self.rule == "all":
            found = all_history_boundaries(events, cands, EVENT_KEYS, hot=hot)
            bounds = [
                F.col("_origin")["id"].alias("origin_session_id"),
                F.col("_origin")["t"].alias("origin_session_created_at"),
                F.col("_previous")["id"].alias("previous_session_id"),
                F.col("_previous")["t"].alias("previous_session_created_at"),
            ]
        else:
            found = newest_two_candidates(events, cands, EVENT_KEYS, hot=hot)
            newest, second = F.col("_newest"), F.col("_second")
            done = newest["c"] == F.lit(1)
            bounds = [
                F.when(done, newest["id"]).alias("origin_session_id"),
                F.when(done, newest["t"]).alias("origin_session_created_at"),
                second["id"].alias("previous_session_id"),
                second["t"].alias("previous_session_created_at"),
            ]
        return found.select(
            *EVENT_KEYS, *[F.col("_event")[c].alias(c) for c in columns], *bounds, F.lit(batch_id).alias("_v")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The handler reads the batch several times; keep it instead of re-reading the files.
        batch = batch.persist()
        try:
            self._handle(batch, batch_id)
        finally:
            batch.unpersist()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("_src") == "e").select("_e.*")
        sessions = batch.where(F.col("_src") == "s").select("_s.*")
        matchable, rest, columns = keyed_events(events, self._eligible())
        cands = usable_candidates(sessions, self.links)
        self._store(matchable, self.events_path, batch_id)
        self._store(cands, self.candidates_path, batch_id)
        touched = matchable.select(*EVENT_KEYS).unionByName(cands.select(*EVENT_KEYS)).distinct()
        # At most KEY_BUCKETS small integers reach the driver.
        buckets = [r[0] for r in touched.select(_key_bucket()).distinct().collect()]
        key_types = {k: matchable.schema[k].dataType for k in EVENT_KEYS}
        unmatched = rest.select(
            *[F.lit(None).cast(key_types[k]).alias(k) for k in EVENT_KEYS],
            *[F.col("_event")[c].alias(c) for c in columns],
            *null_boundaries(rest, sessions),
            F.lit(batch_id).alias("_v"),
        )
        if buckets and path_exists(self.spark, self.events_path):
            credited = self._credit(
                self._stored(matchable, self.events_path, batch_id, buckets, touched),
                self._stored(cands, self.candidates_path, batch_id, buckets, touched),
                columns,
                batch_id,
            )
            unmatched = credited.unionByName(unmatched)
        self.facts.append(unmatched, batch_id)


def _streaming_events(spark: SparkSession, source_dir: str, root: str, rule: str, as_of: _dt.date | None) -> DataFrame:
    events = read_stream(spark, source_dir, EVENTS, EVENT_SCHEMA)
    sessions = read_stream(spark, source_dir, SESSIONS, SESSION_SCHEMA)
    sink = _EventCredit(spark, root, read_table(spark, source_dir, LINKS), rule, as_of)
    run_until_caught_up(_tagged_union(events, sessions), f"{root}/checkpoint", sink)
    return sink.facts.read().drop(*EVENT_KEYS, "_v")


def streaming_event_timeliness(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Event timeliness maintained as events and sessions stream in, in any order."""
    return _streaming_events(spark, source_dir, root, "all", None)


def streaming_event_facts(spark: SparkSession, source_dir: str, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Event facts (latest-two rule, fixed ``as_of``) maintained as events and sessions stream in."""
    return _streaming_events(spark, source_dir, root, "latest_two", as_of or _dt.date.today())


# --- source-level entry points -------------------------------------------------


def build_streaming_transaction_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_transaction_sessions(spark, source_dir, scratch_path(spark, "stream-transaction-sessions"))


def build_streaming_session_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_session_activity(spark, source_dir, scratch_path(spark, "stream-session-activity"))


def build_streaming_daily_polling_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_daily_polling_volume(spark, source_dir, scratch_path(spark, "stream-daily-volume"))


def build_streaming_latest_session_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_latest_session_state(spark, source_dir, scratch_path(spark, "stream-session-state"))


def build_streaming_refresh_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_refresh_facts(spark, source_dir, scratch_path(spark, "stream-refresh-facts"))


def build_streaming_event_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_event_timeliness(spark, source_dir, scratch_path(spark, "stream-event-timeliness"))


def build_streaming_event_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_event_facts(spark, source_dir, scratch_path(spark, "stream-event-facts"), REPORT_AS_OF)
