"""Event timeliness: which polling session found each container event, and which came before it.

Candidates for an event are the usable sessions ('COMPLETED' or
'NO_DATA_FOUND'), expanded to transactions through links, with the event's
transaction, target and channel (exact, case-sensitive; NULL never matches),
created at or before the event.  Two rules credit sessions:

* **all history** (:func:`event_timeliness`): origin = newest 'COMPLETED'
  candidate; previous = newest candidate strictly earlier than the origin, or
  the newest of all without an origin;
* **latest two** (:func:`event_facts`): for events inside a one-year look-back,
  origin = the newest candidate if it is 'COMPLETED'; previous = the
  second-newest candidate row.

Both run as one sorted time line per key (:mod:`pollfacts.operators.asof`),
never as an event x session join.  Events that cannot match (no channel,
transaction or target, or outside the look-back) bypass the time line and keep
NULL boundaries.  Every event row is kept, repeats included, with all its
columns except the ``data`` payload.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.functions.time import as_date, lookback_cutoff, micros, seconds_between, utc_midnight
from pollfacts.operators.asof import all_history_boundaries, newest_two_candidates
from pollfacts.operators.running import totals_at
from pollfacts.operators.skew import COMPUTE, ROWS_PER_SPLIT, materialized_hot_keys
from pollfacts.plans.sessions import transaction_sessions, usable_sessions
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import EVENTS, LINKS, SESSIONS, read_table, write_parquet

PAYLOAD = "data"
KEYS = ("_k_tx", "_k_target", "_k_channel")
BOUNDARY_COLUMNS = (
    "origin_session_id",
    "origin_session_created_at",
    "previous_session_id",
    "previous_session_created_at",
)

# The as-of date the published look-back facts are pinned to.  The
# DataFrame-level functions default to the run date instead.
REPORT_AS_OF = _dt.date(2027, 1, 1)
# First days of the months that the look-back history is rebuilt for.
BACKFILL_FIRST_MONTH = _dt.date(2025, 8, 1)
BACKFILL_MONTHS = 12


def scoped_events(events: DataFrame) -> DataFrame:
    """Every event row without its payload, plus its polling channel (``scope``) and ``event_target_id``."""
    return (
        events.drop(PAYLOAD)
        .withColumn("scope", K.event_scope())
        .withColumn("event_target_id", K.event_target_id())
    )


def lookback_events(events: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Events created at or after midnight UTC of ``as_of`` minus one calendar year; no upper bound."""
    return events.drop(PAYLOAD).where(F.col("created_at") >= lookback_cutoff(as_of))


def usable_candidates(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Usable sessions expanded to transactions, keyed by (transaction, target, channel), NULL keys dropped."""
    return candidates_from_expanded(transaction_sessions(usable_sessions(sessions), links))


def candidates_from_expanded(expanded: DataFrame) -> DataFrame:
    """Candidates from sessions already expanded to transactions (the ``transaction_sessions`` table)."""
    return (
        expanded.where(F.col("status").isin(*K.USABLE_STATUSES))
        .select(
            F.col("transaction_id").alias("_k_tx"),
            F.col("target_id").alias("_k_target"),
            F.col("context").alias("_k_channel"),
            micros("created_at").alias("_t"),
            F.col("created_at").alias("_ts"),
            F.col("id").alias("_sid"),
            (F.col("status") == F.lit(K.COMPLETED)).alias("_completed"),
        )
        .where(F.col("_k_tx").isNotNull() & F.col("_k_target").isNotNull() & F.col("_k_channel").isNotNull())
    )


def candidate_hot_keys(
    candidates: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame | None:
    """Hot (transaction, target, channel) keys of the candidate sessions, for jobs that share them."""
    return materialized_hot_keys(candidates, KEYS, rows_per_split, time_col="_t")


def keyed_events(events: DataFrame, eligible: Column | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split events into those that can match sessions (with keys and ``_t``) and the rest.

    Both carry the event columns (without ``data``) in an ``_event`` struct;
    the column names are returned too.
    """
    ev = events.drop(PAYLOAD)
    columns = ev.columns
    keyed = ev.select(
        F.struct(*columns).alias("_event"),
        F.col("transaction_id").alias("_k_tx"),
        K.event_target_id().alias("_k_target"),
        K.event_scope().alias("_k_channel"),
        micros("created_at").alias("_t"),
        (F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))).alias("_eligible"),
    )
    ok = F.col("_k_tx").isNotNull() & F.col("_k_target").isNotNull() & F.col("_k_channel").isNotNull()
    keyed = keyed.withColumn("_matchable", ok & F.col("_eligible")).drop("_eligible")
    return keyed.where(F.col("_matchable")), keyed.where(~F.col("_matchable")), columns


def null_boundaries(rows: DataFrame, sessions: DataFrame) -> list[Column]:
    """The four boundary columns as typed NULLs."""
    id_type = sessions.schema["id"].dataType
    ts_type = sessions.schema["created_at"].dataType
    return [
        F.lit(None).cast(id_type).alias("origin_session_id"),
        F.lit(None).cast(ts_type).alias("origin_session_created_at"),
        F.lit(None).cast(id_type).alias("previous_session_id"),
        F.lit(None).cast(ts_type).alias("previous_session_created_at"),
    ]


def written_usable_sessions(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Usable sessions expanded to transactions, written once for jobs that run over them more than once."""
    path = scratch_path(sessions.sparkSession, "usable-sessions")
    transaction_sessions(usable_sessions(sessions), links).write.parquet(path)
    return sessions.sparkSession.read.parquet(path)


def _candidates(sessions: DataFrame, links: DataFrame, expanded: DataFrame | None) -> DataFrame:
    return usable_candidates(sessions, links) if expanded is None else candidates_from_expanded(expanded)


def event_timeliness(
    events: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    rows_per_split: int = ROWS_PER_SPLIT,
    expanded_sessions: DataFrame | None = None,
    hot: DataFrame | None | str = COMPUTE,
) -> DataFrame:
    """Every event row (without ``data``) with its all-history origin and previous session.

    ``expanded_sessions``, when given, is the ``transaction_sessions`` table of
    the same sessions and links (for example one just written), and saves
    expanding the sessions through the links again.  ``hot`` may be a hot-key
    table shared by several jobs (see :func:`candidate_hot_keys`).
    """
    matchable, rest, columns = keyed_events(events)
    credited = all_history_boundaries(
        matchable, _candidates(sessions, links, expanded_sessions), KEYS, rows_per_split, hot
    )
    found = credited.select(
        *[F.col("_event")[c].alias(c) for c in columns],
        F.col("_origin")["id"].alias("origin_session_id"),
        F.col("_origin")["t"].alias("origin_session_created_at"),
        F.col("_previous")["id"].alias("previous_session_id"),
        F.col("_previous")["t"].alias("previous_session_created_at"),
    )
    unmatched = rest.select(*[F.col("_event")[c].alias(c) for c in columns], *null_boundaries(rest, sessions))
    return found.unionByName(unmatched)


def _latest_two(
    events: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    as_of: _dt.date | str | None,
    rows_per_split: int,
    expanded_sessions: DataFrame | None = None,
    hot: DataFrame | None | str = COMPUTE,
) -> tuple[DataFrame, DataFrame, list[str]]:
    eligible = None if as_of is False else F.col("created_at") >= lookback_cutoff(as_of)
    matchable, rest, columns = keyed_events(events, eligible)
    found = newest_two_candidates(
        matchable, _candidates(sessions, links, expanded_sessions), KEYS, rows_per_split, hot
    )
    return found, rest, columns


def event_facts(
    events: DataFrame,
    sessions: DataFrame,
    links: DataFrame,
    as_of: _dt.date | str | None = None,
    rows_per_split: int = ROWS_PER_SPLIT,
    expanded_sessions: DataFrame | None = None,
    hot: DataFrame | None | str = COMPUTE,
) -> DataFrame:
    """Every event row (without ``data``) with its latest-two origin and previous session.

    Events created before midnight UTC of ``as_of`` (default: the run date)
    minus one calendar year get no candidates and keep four NULLs.
    ``expanded_sessions`` and ``hot`` are as in :func:`event_timeliness`.
    """
    found, rest, columns = _latest_two(
        events, sessions, links, as_of, rows_per_split, expanded_sessions, hot
    )
    newest, second = F.col("_newest"), F.col("_second")
    done = newest["c"] == F.lit(1)
    out = found.select(
        *[F.col("_event")[c].alias(c) for c in columns],
        F.when(done, newest["id"]).alias("origin_session_id"),
        F.when(done, newest["t"]).alias("origin_session_created_at"),
        second["id"].alias("previous_session_id"),
        second["t"].alias("previous_session_created_at"),
    )
    unmatched = rest.select(*[F.col("_event")[c].alias(c) for c in columns], *null_boundaries(rest, sessions))
    return out.unionByName(unmatched)


def _status_of(flag: Column) -> Column:
    return F.when(flag == F.lit(1), F.lit(K.COMPLETED)).when(flag == F.lit(0), F.lit(K.NO_DATA_FOUND))


def latest_two_sessions(
    events: DataFrame, sessions: DataFrame, links: DataFrame, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Per distinct event id inside the look-back with a candidate: its newest two candidate rows."""
    found, _, _ = _latest_two(events.dropDuplicates(["id"]), sessions, links, as_of, ROWS_PER_SPLIT)
    newest, second = F.col("_newest"), F.col("_second")
    return found.where(newest.isNotNull()).select(
        F.col("_event")["id"].alias("event_id"),
        newest["id"].alias("newest_session_id"),
        newest["t"].alias("newest_session_created_at"),
        _status_of(newest["c"]).alias("newest_status"),
        second["id"].alias("second_session_id"),
        second["t"].alias("second_session_created_at"),
        _status_of(second["c"]).alias("second_status"),
        F.col("_count").alias("candidate_count"),
    )


def event_candidate_counts(
    events: DataFrame, sessions: DataFrame, links: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Per distinct event id: candidate rows, 'COMPLETED' candidate rows and distinct candidate sessions."""
    matchable, rest, _ = keyed_events(events.dropDuplicates(["id"]))
    # The rows, the sessions' first times and the search for hot keys all read the candidates.
    candidates = candidates_from_expanded(written_usable_sessions(sessions, links))
    counts = ("candidate_count", "completed_candidate_count", "distinct_candidate_sessions")

    def counted(rows: DataFrame, *values: Column) -> DataFrame:
        return rows.select(*KEYS, "_t", *[v.cast("int").alias(c) for v, c in zip(values, counts, strict=True)])

    # A session counts as distinct once, at its first time on the key's time line.
    one, none = F.lit(1), F.lit(0)
    firsts = candidates.groupBy(*KEYS, "_sid").agg(F.min("_t").alias("_t"))
    rows = counted(candidates, one, F.col("_completed"), none).unionByName(counted(firsts, none, none, one))
    event_id = F.col("_event")["id"].alias("event_id")
    moments = matchable.select(*KEYS, "_t", F.struct(event_id).alias("_moment"))
    found = totals_at(rows, moments, KEYS, counts, rows_per_split).select("_moment.event_id", *counts)
    return found.unionByName(rest.select(event_id, *[none.cast("long").alias(c) for c in counts]))


def event_boundaries(timeliness: DataFrame) -> DataFrame:
    """Per distinct event id, only the four boundary columns (copies of an id agree)."""
    return timeliness.select(F.col("id").alias("event_id"), *BOUNDARY_COLUMNS).dropDuplicates(["event_id"])


def origin_sessions(timeliness: DataFrame) -> DataFrame:
    return (
        timeliness.where(F.col("origin_session_id").isNotNull())
        .select(F.col("id").alias("event_id"), "origin_session_id", "origin_session_created_at")
        .dropDuplicates(["event_id"])
    )


def previous_sessions(timeliness: DataFrame) -> DataFrame:
    has_candidate = F.col("origin_session_id").isNotNull() | F.col("previous_session_id").isNotNull()
    return (
        timeliness.where(has_candidate)
        .select(
            F.col("id").alias("event_id"),
            "previous_session_id",
            "previous_session_created_at",
            F.col("origin_session_id").isNotNull().alias("has_origin"),
        )
        .dropDuplicates(["event_id"])
    )


def undetected_events(timeliness: DataFrame) -> DataFrame:
    """Event rows no earlier usable poll explains, with the reason."""
    none = F.lit(True)
    for c in BOUNDARY_COLUMNS:
        none = none & F.col(c).isNull()
    reason = (
        F.when(K.event_scope().isNull(), F.lit("unknown_source"))
        .when(F.col("transaction_id").isNull(), F.lit("no_transaction"))
        .when(K.event_target_id().isNull(), F.lit("no_target"))
        .otherwise(F.lit("no_prior_session"))
    )
    return timeliness.where(none).select(
        "id", "created_at", "transaction_id", "source", "shipping_line_id", "terminal_id", reason.alias("reason")
    )


def event_detection_windows(timeliness: DataFrame) -> DataFrame:
    """Credited events: seconds from the previous to the finding poll, and from it to recording."""
    return timeliness.where(F.col("origin_session_created_at").isNotNull()).select(
        "id",
        "created_at",
        "source",
        "origin_session_id",
        "previous_session_id",
        seconds_between("previous_session_created_at", "origin_session_created_at").alias(
            "detection_window_seconds"
        ),
        seconds_between("origin_session_created_at", "created_at").alias("recording_lag_seconds"),
    )


def detection_coverage_by_source(timeliness: DataFrame) -> DataFrame:
    return (
        timeliness.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count("origin_session_id").alias("with_origin_count"),
            F.count("previous_session_id").alias("with_previous_count"),
        )
        .withColumn(
            "coverage", F.col("with_origin_count").cast("double") / F.col("event_count").cast("double")
        )
    )


def detection_lag_quantiles(windows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    lag = F.percentile_approx("recording_lag_seconds", [0.5, 0.9, 0.99], accuracy)
    win = F.percentile_approx("detection_window_seconds", [0.5, 0.9], accuracy)
    out = windows.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"), lag.alias("_l"), win.alias("_w"))
    return out.select(
        "source",
        "row_count",
        F.col("_l")[0].cast("long").alias("p50_recording_lag"),
        F.col("_l")[1].cast("long").alias("p90_recording_lag"),
        F.col("_l")[2].cast("long").alias("p99_recording_lag"),
        F.col("_w")[0].cast("long").alias("p50_detection_window"),
        F.col("_w")[1].cast("long").alias("p90_detection_window"),
    )


def session_yield(timeliness: DataFrame) -> DataFrame:
    """Per crediting session: events found, distinct events, first and last event times."""
    return (
        timeliness.where(F.col("origin_session_id").isNotNull())
        .groupBy("origin_session_id")
        .agg(
            F.max("origin_session_created_at").alias("session_created_at"),
            F.count(F.lit(1)).alias("events_found"),
            F.count_distinct("id").alias("distinct_events_found"),
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
        )
    )


def first_detection_per_transaction(timeliness: DataFrame) -> DataFrame:
    """Per transaction and event code, the first recorded event (by created_at, id) and its origin."""
    order = F.struct("created_at", "id")
    chosen = F.struct("id", "created_at", "source", "origin_session_id", "origin_session_created_at")
    out = (
        timeliness.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "event_code")
        .agg(F.min_by(chosen, order).alias("_c"), F.count(F.lit(1)).alias("event_count"))
    )
    return out.select(
        "transaction_id",
        "event_code",
        *[F.col("_c")[c].alias(c) for c in ("id", "created_at", "source", "origin_session_id", "origin_session_created_at")],
        "event_count",
    )


def timeliness_rule_diff(
    events: DataFrame, sessions: DataFrame, links: DataFrame, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Event ids whose (origin, previous) differ between the all-history and latest-two rules."""
    needed = ("id", "created_at", "transaction_id", "source", "shipping_line_id", "terminal_id")
    distinct_events = events.select(*needed).dropDuplicates(["id"])
    expanded = written_usable_sessions(sessions, links)
    hot = candidate_hot_keys(candidates_from_expanded(expanded))
    a = event_timeliness(distinct_events, sessions, links, expanded_sessions=expanded, hot=hot).select(
        "id",
        "created_at",
        F.col("origin_session_id").alias("all_history_origin_id"),
        F.col("previous_session_id").alias("all_history_previous_id"),
    )
    b = event_facts(distinct_events, sessions, links, as_of, expanded_sessions=expanded, hot=hot).select(
        F.col("id").alias("_id"),
        F.col("origin_session_id").alias("latest_two_origin_id"),
        F.col("previous_session_id").alias("latest_two_previous_id"),
    )
    j = a.join(b, a["id"] == b["_id"], "inner")
    same = j["all_history_origin_id"].eqNullSafe(j["latest_two_origin_id"]) & j[
        "all_history_previous_id"
    ].eqNullSafe(j["latest_two_previous_id"])
    kind = (
        F.when(F.col("created_at") < lookback_cutoff(as_of), F.lit("before_cutoff"))
        .when(~j["all_history_origin_id"].eqNullSafe(j["latest_two_origin_id"]), F.lit("origin_differs"))
        .otherwise(F.lit("previous_differs"))
    )
    return j.where(~same).select(
        "id",
        "all_history_origin_id",
        "all_history_previous_id",
        "latest_two_origin_id",
        "latest_two_previous_id",
        kind.alias("kind"),
    )


def month_starts(first: _dt.date, count: int) -> list[_dt.date]:
    out, y, m = [], first.year, first.month
    for _ in range(count):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def event_facts_backfill(
    events: DataFrame, sessions: DataFrame, links: DataFrame, as_of_dates: Sequence[_dt.date]
) -> DataFrame:
    """Event facts as computed on each of ``as_of_dates``.

    An event's latest-two result depends only on sessions before it, never on
    the as-of date, which only decides whether the event is inside the
    look-back.  So the time line runs once over all events, and each output
    date masks the events before its cutoff.
    """
    found, rest, _ = _latest_two(events, sessions, links, False, ROWS_PER_SPLIT)
    newest, second = F.col("_newest"), F.col("_second")
    done = newest["c"] == F.lit(1)
    facts = found.select(
        F.col("_event")["id"].alias("id"),
        F.col("_event")["created_at"].alias("_created_at"),
        F.when(done, newest["id"]).alias("origin_session_id"),
        F.when(done, newest["t"]).alias("origin_session_created_at"),
        second["id"].alias("previous_session_id"),
        second["t"].alias("previous_session_created_at"),
    ).unionByName(
        rest.select(
            F.col("_event")["id"].alias("id"),
            F.col("_event")["created_at"].alias("_created_at"),
            *null_boundaries(rest, sessions),
        )
    )
    dates = F.array(*[F.lit(as_date(d)) for d in as_of_dates])
    exploded = facts.withColumn("as_of", F.explode(dates))
    inside = F.col("_created_at") >= utc_midnight(F.add_months(F.col("as_of"), -12))
    return exploded.select(
        "as_of",
        "id",
        *[F.when(inside, F.col(c)).alias(c) for c in BOUNDARY_COLUMNS],
    )


def detection_latency_by_target(timeliness: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event channel and target: how long after an event occurred the poller credited it.

    Uses credited events whose source reports an occurrence time.  The lag is
    whole seconds from ``occurred_at`` to the crediting session; a negative lag
    means the source dated the event after the poll that found it, and is
    counted separately.  Percentiles are approximate (relative rank error
    ``1 / accuracy``); count, mean and maximum are exact.
    """
    lag = seconds_between("occurred_at", "origin_session_created_at")
    credited = timeliness.where(
        F.col("origin_session_created_at").isNotNull() & F.col("occurred_at").isNotNull()
    ).select(
        K.event_scope().alias("channel"), K.event_target_id().alias("target_id"), lag.alias("_lag")
    )
    out = credited.groupBy("channel", "target_id").agg(
        F.count(F.lit(1)).alias("credited_event_count"),
        F.count(F.when(F.col("_lag") < 0, F.lit(1))).alias("negative_lag_count"),
        F.avg(F.col("_lag").cast("double")).alias("mean_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.percentile_approx("_lag", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "channel",
        "target_id",
        "credited_event_count",
        "negative_lag_count",
        "mean_lag_seconds",
        "max_lag_seconds",
        F.col("_q")[0].cast("long").alias("p50_lag_seconds"),
        F.col("_q")[1].cast("long").alias("p90_lag_seconds"),
    )


# --- source-level entry points -------------------------------------------------


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, source_dir, EVENTS),
        read_table(spark, source_dir, SESSIONS),
        read_table(spark, source_dir, LINKS),
    )


def build_scoped_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoped_events(read_table(spark, source_dir, EVENTS))


def build_lookback_events(spark: SparkSession, source_dir: str, as_of: _dt.date | None = REPORT_AS_OF) -> DataFrame:
    return lookback_events(read_table(spark, source_dir, EVENTS), as_of)


def build_event_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_timeliness(*_sources(spark, source_dir))


def write_event_timeliness(spark: SparkSession, source_dir: str, output_path: str) -> int:
    """Write the all-history event facts, replacing earlier output; returns the rows written."""
    write_parquet(build_event_timeliness(spark, source_dir), output_path, "overwrite")
    return spark.read.parquet(output_path).count()


def build_event_facts(spark: SparkSession, source_dir: str, as_of: _dt.date | None = REPORT_AS_OF) -> DataFrame:
    return event_facts(*_sources(spark, source_dir), as_of=as_of)


def write_event_facts(
    spark: SparkSession, source_dir: str, output_path: str, as_of: _dt.date | None = None
) -> int:
    """Write the latest-two event facts (as of ``as_of``, default the run date), replacing earlier output."""
    write_parquet(event_facts(*_sources(spark, source_dir), as_of=as_of), output_path, "overwrite")
    return spark.read.parquet(output_path).count()


def _distinct_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    events, sessions, links = _sources(spark, source_dir)
    return event_timeliness(events.dropDuplicates(["id"]), sessions, links)


def build_event_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_boundaries(_distinct_timeliness(spark, source_dir))


def build_origin_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return origin_sessions(_distinct_timeliness(spark, source_dir))


def build_previous_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return previous_sessions(_distinct_timeliness(spark, source_dir))


def build_latest_two_sessions(spark: SparkSession, source_dir: str, as_of: _dt.date | None = REPORT_AS_OF) -> DataFrame:
    return latest_two_sessions(*_sources(spark, source_dir), as_of=as_of)


def build_event_candidate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_candidate_counts(*_sources(spark, source_dir))


def build_undetected_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return undetected_events(build_event_timeliness(spark, source_dir))


def build_event_detection_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_detection_windows(build_event_timeliness(spark, source_dir))


def build_detection_coverage_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return detection_coverage_by_source(build_event_timeliness(spark, source_dir))


def build_detection_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return detection_lag_quantiles(event_detection_windows(build_event_timeliness(spark, source_dir)))


def build_session_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_yield(build_event_timeliness(spark, source_dir))


def build_first_detection_per_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_detection_per_transaction(build_event_timeliness(spark, source_dir))


def build_timeliness_rule_diff(
    spark: SparkSession, source_dir: str, as_of: _dt.date | None = REPORT_AS_OF
) -> DataFrame:
    return timeliness_rule_diff(*_sources(spark, source_dir), as_of=as_of)


def build_detection_latency_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return detection_latency_by_target(build_event_timeliness(spark, source_dir))


def build_event_facts_monthly_backfill(
    spark: SparkSession,
    source_dir: str,
    first_month: _dt.date = BACKFILL_FIRST_MONTH,
    months: int = BACKFILL_MONTHS,
) -> DataFrame:
    return event_facts_backfill(*_sources(spark, source_dir), month_starts(first_month, months))


# --- equivalent DuckDB SQL: a plain join-then-rank per event row, for the tests -

_CANDIDATES_SQL = """
c AS (
  SELECT s.id AS sid, s.created_at AS st, s.status AS sstatus, s.context AS ctx,
         COALESCE(s.terminal_id, s.shipping_line_id) AS target, s.transaction_id AS tx
  FROM polling_sessions s
  WHERE s.transaction_id IS NOT NULL AND s.status IN ('COMPLETED', 'NO_DATA_FOUND')
  UNION ALL
  SELECT s.id, s.created_at, s.status, s.context, COALESCE(s.terminal_id, s.shipping_line_id),
         l.containertransaction_id
  FROM polling_sessions s LEFT JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
  WHERE s.transaction_id IS NULL AND s.status IN ('COMPLETED', 'NO_DATA_FOUND')),
e AS (
  SELECT *, ROW_NUMBER() OVER () AS erow,
         CASE WHEN source = 'shipping line' THEN 'SSL' WHEN source IN ('individual gate', 'bulk gate') THEN 'GATE'
              WHEN source = 'pickup' THEN 'PICKUP' END AS scope,
         CASE WHEN source = 'shipping line' THEN shipping_line_id ELSE terminal_id END AS etarget
  FROM container_events)
"""

EVENT_TIMELINESS_SQL = f"""
WITH {_CANDIDATES_SQL},
p AS (
  SELECT e.erow, c.* FROM e JOIN c ON c.tx = e.transaction_id AND c.target = e.etarget AND c.ctx = e.scope
                                  AND c.st <= e.created_at),
o AS (
  SELECT erow, arg_max(sid, (st, sid)) AS oid, max(st) AS ot FROM p WHERE sstatus = 'COMPLETED' GROUP BY erow),
pv AS (
  SELECT p.erow, arg_max(p.sid, (p.st, p.sid)) AS pid, max(p.st) AS pt
  FROM p LEFT JOIN o ON o.erow = p.erow
  WHERE o.ot IS NULL OR p.st < o.ot
  GROUP BY p.erow)
SELECT e.* EXCLUDE (erow, scope, etarget, data), o.oid AS origin_session_id, o.ot AS origin_session_created_at,
       pv.pid AS previous_session_id, pv.pt AS previous_session_created_at
FROM e LEFT JOIN o ON o.erow = e.erow LEFT JOIN pv ON pv.erow = e.erow
"""

EVENT_FACTS_SQL = f"""
WITH {_CANDIDATES_SQL},
p AS (
  SELECT e.erow, c.*,
         ROW_NUMBER() OVER (PARTITION BY e.erow ORDER BY c.st DESC, c.sid DESC,
                            CASE WHEN c.sstatus = 'COMPLETED' THEN 1 ELSE 0 END DESC) AS rn
  FROM e JOIN c ON c.tx = e.transaction_id AND c.target = e.etarget AND c.ctx = e.scope
              AND c.st <= e.created_at
  WHERE e.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT e.* EXCLUDE (erow, scope, etarget, data),
       CASE WHEN n1.sstatus = 'COMPLETED' THEN n1.sid END AS origin_session_id,
       CASE WHEN n1.sstatus = 'COMPLETED' THEN n1.st END AS origin_session_created_at,
       n2.sid AS previous_session_id, n2.st AS previous_session_created_at
FROM e LEFT JOIN p n1 ON n1.erow = e.erow AND n1.rn = 1 LEFT JOIN p n2 ON n2.erow = e.erow AND n2.rn = 2
"""

SCOPED_EVENTS_SQL = """
SELECT * EXCLUDE (data),
       CASE WHEN source = 'shipping line' THEN 'SSL' WHEN source IN ('individual gate', 'bulk gate') THEN 'GATE'
            WHEN source = 'pickup' THEN 'PICKUP' END AS scope,
       CASE WHEN source = 'shipping line' THEN shipping_line_id ELSE terminal_id END AS event_target_id
FROM container_events
"""

LOOKBACK_EVENTS_SQL = """
SELECT * EXCLUDE (data) FROM container_events WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

EVENT_BOUNDARIES_SQL = f"""
SELECT DISTINCT id AS event_id, origin_session_id, origin_session_created_at, previous_session_id,
       previous_session_created_at
FROM ({EVENT_TIMELINESS_SQL})
"""

ORIGIN_SESSIONS_SQL = f"""
SELECT DISTINCT id AS event_id, origin_session_id, origin_session_created_at
FROM ({EVENT_TIMELINESS_SQL}) WHERE origin_session_id IS NOT NULL
"""

PREVIOUS_SESSIONS_SQL = f"""
SELECT DISTINCT id AS event_id, previous_session_id, previous_session_created_at,
       origin_session_id IS NOT NULL AS has_origin
FROM ({EVENT_TIMELINESS_SQL}) WHERE origin_session_id IS NOT NULL OR previous_session_id IS NOT NULL
"""

UNDETECTED_EVENTS_SQL = f"""
SELECT id, created_at, transaction_id, source, shipping_line_id, terminal_id,
       CASE WHEN source IS NULL OR source NOT IN ('shipping line', 'individual gate', 'bulk gate', 'pickup')
              THEN 'unknown_source'
            WHEN transaction_id IS NULL THEN 'no_transaction'
            WHEN (CASE WHEN source = 'shipping line' THEN shipping_line_id ELSE terminal_id END) IS NULL
              THEN 'no_target'
            ELSE 'no_prior_session' END AS reason
FROM ({EVENT_TIMELINESS_SQL})
WHERE origin_session_id IS NULL AND origin_session_created_at IS NULL AND previous_session_id IS NULL
  AND previous_session_created_at IS NULL
"""

EVENT_DETECTION_WINDOWS_SQL = f"""
SELECT id, created_at, source, origin_session_id, previous_session_id,
       CAST(TRUNC((epoch_us(origin_session_created_at) - epoch_us(previous_session_created_at)) / 1000000.0)
            AS BIGINT) AS detection_window_seconds,
       CAST(TRUNC((epoch_us(created_at) - epoch_us(origin_session_created_at)) / 1000000.0) AS BIGINT)
         AS recording_lag_seconds
FROM ({EVENT_TIMELINESS_SQL}) WHERE origin_session_created_at IS NOT NULL
"""

DETECTION_COVERAGE_BY_SOURCE_SQL = f"""
SELECT source, COUNT(*) AS event_count, COUNT(origin_session_id) AS with_origin_count,
       COUNT(previous_session_id) AS with_previous_count,
       COUNT(origin_session_id)::DOUBLE / COUNT(*) AS coverage
FROM ({EVENT_TIMELINESS_SQL}) GROUP BY source
"""

SESSION_YIELD_SQL = f"""
SELECT origin_session_id, MAX(origin_session_created_at) AS session_created_at, COUNT(*) AS events_found,
       COUNT(DISTINCT id) AS distinct_events_found, MIN(created_at) AS first_event_at,
       MAX(created_at) AS last_event_at
FROM ({EVENT_TIMELINESS_SQL}) WHERE origin_session_id IS NOT NULL GROUP BY origin_session_id
"""

FIRST_DETECTION_PER_TRANSACTION_SQL = f"""
WITH t AS (SELECT * FROM ({EVENT_TIMELINESS_SQL}) WHERE transaction_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id, event_code ORDER BY created_at, id) AS rn,
             COUNT(*) OVER (PARTITION BY transaction_id, event_code) AS event_count
      FROM t)
SELECT transaction_id, event_code, id, created_at, source, origin_session_id, origin_session_created_at,
       event_count
FROM r WHERE rn = 1
"""

TIMELINESS_RULE_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT id, created_at, origin_session_id, previous_session_id FROM ({EVENT_TIMELINESS_SQL})),
b AS (SELECT DISTINCT id, origin_session_id, previous_session_id FROM ({EVENT_FACTS_SQL}))
SELECT a.id, a.origin_session_id AS all_history_origin_id, a.previous_session_id AS all_history_previous_id,
       b.origin_session_id AS latest_two_origin_id, b.previous_session_id AS latest_two_previous_id,
       CASE WHEN a.created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'before_cutoff'
            WHEN a.origin_session_id IS DISTINCT FROM b.origin_session_id THEN 'origin_differs'
            ELSE 'previous_differs' END AS kind
FROM a JOIN b ON a.id = b.id
WHERE a.origin_session_id IS DISTINCT FROM b.origin_session_id
   OR a.previous_session_id IS DISTINCT FROM b.previous_session_id
"""

LATEST_TWO_SESSIONS_SQL = f"""
WITH {_CANDIDATES_SQL},
d AS (SELECT * FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY erow) = 1),
p AS (
  SELECT d.id AS event_id, c.*,
         ROW_NUMBER() OVER (PARTITION BY d.id ORDER BY c.st DESC, c.sid DESC,
                            CASE WHEN c.sstatus = 'COMPLETED' THEN 1 ELSE 0 END DESC) AS rn,
         COUNT(*) OVER (PARTITION BY d.id) AS n
  FROM d JOIN c ON c.tx = d.transaction_id AND c.target = d.etarget AND c.ctx = d.scope AND c.st <= d.created_at
  WHERE d.created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT n1.event_id, n1.sid AS newest_session_id, n1.st AS newest_session_created_at, n1.sstatus AS newest_status,
       n2.sid AS second_session_id, n2.st AS second_session_created_at, n2.sstatus AS second_status,
       n1.n AS candidate_count
FROM p n1 LEFT JOIN p n2 ON n2.event_id = n1.event_id AND n2.rn = 2
WHERE n1.rn = 1
"""

EVENT_CANDIDATE_COUNTS_SQL = f"""
WITH {_CANDIDATES_SQL},
d AS (SELECT * FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY erow) = 1)
SELECT d.id AS event_id, COUNT(c.sid) AS candidate_count,
       COUNT(CASE WHEN c.sstatus = 'COMPLETED' THEN 1 END) AS completed_candidate_count,
       COUNT(DISTINCT c.sid) AS distinct_candidate_sessions
FROM d LEFT JOIN c ON c.tx = d.transaction_id AND c.target = d.etarget AND c.ctx = d.scope AND c.st <= d.created_at
GROUP BY d.id
"""

EVENT_FACTS_MONTHLY_BACKFILL_SQL = f"""
WITH {_CANDIDATES_SQL},
dates AS (
  SELECT CAST(m AS DATE) AS as_of,
         CAST(CAST(m AS DATE) - INTERVAL 1 YEAR AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff
  FROM range(DATE '2025-08-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)),
p AS (
  SELECT d.as_of, e.erow, c.*,
         ROW_NUMBER() OVER (PARTITION BY d.as_of, e.erow ORDER BY c.st DESC, c.sid DESC,
                            CASE WHEN c.sstatus = 'COMPLETED' THEN 1 ELSE 0 END DESC) AS rn
  FROM dates d JOIN e ON e.created_at >= d.cutoff
  JOIN c ON c.tx = e.transaction_id AND c.target = e.etarget AND c.ctx = e.scope AND c.st <= e.created_at)
SELECT d.as_of, e.id,
       CASE WHEN n1.sstatus = 'COMPLETED' THEN n1.sid END AS origin_session_id,
       CASE WHEN n1.sstatus = 'COMPLETED' THEN n1.st END AS origin_session_created_at,
       n2.sid AS previous_session_id, n2.st AS previous_session_created_at
FROM dates d CROSS JOIN e
LEFT JOIN p n1 ON n1.as_of = d.as_of AND n1.erow = e.erow AND n1.rn = 1
LEFT JOIN p n2 ON n2.as_of = d.as_of AND n2.erow = e.erow AND n2.rn = 2
"""

EVENT_TIMELINESS_UPSERT_SQL = f"""
SELECT * FROM ({EVENT_TIMELINESS_SQL}) QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at) = 1
"""
