"""What polling costs and yields: polling less often, better intervals, and where the polls of a target go."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.functions import schedules as S
from pollfacts.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, micros
from pollfacts.operators.skew import ROWS_PER_SPLIT, gather, materialized_hot_keys, split_by_time
from pollfacts.plans.quality import polling_gaps
from pollfacts.plans.schedules import schedule_session_pairs, unified_schedules
from pollfacts.plans.sessions import transaction_sessions
from pollfacts.plans.timeliness import KEYS, candidate_hot_keys, candidates_from_expanded, event_timeliness
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import (
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    TRANSACTION_SCHEDULES,
    read_table,
)

INTERVAL_HOURS = (1, 2, 4, 8, 12, 24)
_BUCKET = [*KEYS, "_bucket"]


def credited_events(timeliness: DataFrame) -> DataFrame:
    """Distinct events that a poll found, with the key of that poll and its time ``_t``."""
    return (
        timeliness.where("origin_session_id is not null")
        .select(
            "id",
            F.col("transaction_id").alias("_k_tx"),
            K.event_target_id().alias("_k_target"),
            K.event_scope().alias("_k_channel"),
            micros("origin_session_created_at").alias("_t"),
        )
        .dropDuplicates(["id"])
    )


# --- polling less often ----------------------------------------------------------


def kept_polls(times: np.ndarray, gap: int, last: int | None = None) -> np.ndarray:
    """The polls that remain at a minimum distance of ``gap``, each as early as the one before allows.

    ``times`` ascend.  ``last`` is the last poll kept before them, if any.
    """
    kept = []
    at = 0 if last is None else np.searchsorted(times, last + gap)
    while at < len(times):
        kept.append(times[at])
        at = np.searchsorted(times, times[at] + gap)
    return np.array(kept, np.int64)


def passages(times: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """How a choice passes through a stretch of polls, wherever the stretch before it ended.

    The first poll to keep here is one of those within ``gap`` of the stretch's start, or the next one.  Returns these, and
    for each of them the last poll that is then kept in the stretch.
    """
    n = len(times)
    following = np.append(np.searchsorted(times, times + gap), n)
    last = np.arange(n + 1)
    while (following < n).any():  # each pass doubles the number of steps looked ahead
        last = np.where(following < n, last[following], last)
        following = following[following]
    starts = np.searchsorted(times, times[0] + gap) + 1
    return times[:starts], times[last[:n]][:starts]


def _carry_choices(polls: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Per bucket of a split key, for each gap the last poll kept before it and the first one kept after it.

    All buckets are summed up in parallel.  Only these sums pass one after the other, a row per bucket and gap.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = [(*row[:-1], gap, *passages(row[-1], gap)) for gap in gaps]
                yield pd.DataFrame(found, columns=[*_BUCKET, "gap", "first", "last"])

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last = None, None
        for batch in batches:
            rows = []
            for *own, bucket, gap, first, final in batch.itertuples(index=False):
                if key != (*own, gap):
                    key, last = (*own, gap), None
                at = 0 if last is None else np.searchsorted(first, last + gap)
                kept = at < len(first)
                rows.append((*own, bucket, gap, last, first[at] if kept else None))
                last = final[at] if kept else last
            frame = pd.DataFrame(rows, columns=[*_BUCKET, "gap", "before", "first"])
            yield frame.astype({"before": "Int64", "first": "Int64"})

    key_schema = "_k_tx long, _k_target long, _k_channel string, _bucket long, gap long"
    summaries = polls.select(*_BUCKET, "times").mapInPandas(summarise, f"{key_schema}, first array<long>, last array<long>")
    in_order = summaries.repartition(*KEYS, "gap").sortWithinPartitions(*KEYS, "gap", "_bucket")
    later = Window.partitionBy(*KEYS, "gap").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    chosen = in_order.mapInPandas(follow, f"{key_schema}, before long, first long").withColumn("after", F.min("first").over(later))
    return chosen.groupBy(*_BUCKET).agg(F.sort_array(F.collect_list(F.struct("gap", "before", "after"))).alias("carry"))


def polling_interval_simulation(
    expanded_sessions: DataFrame,
    timeliness: DataFrame,
    interval_hours: Sequence[int] = INTERVAL_HOURS,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """What polling less often would cost, per minimum interval and channel.

    For each transaction, target and channel the earliest poll stays, then always the next one at least the interval after the
    last that stayed.  An event is found by the first remaining poll at or after the one that found it.  Returns polls, remaining
    polls, events, events that no remaining poll finds, and mean and greatest delay in whole seconds.

    Each choice depends on the one before.  A key with more than ``rows_per_split`` polls is still cut into buckets that are
    worked on in parallel; see :func:`passages`.  ``expanded_sessions`` is the ``transaction_sessions`` table.
    """
    gaps = sorted(hours * MICROS_PER_HOUR for hours in interval_hours)
    polls = candidates_from_expanded(expanded_sessions).where(F.col("_k_channel").isin(*K.SOURCE_SCOPES.values()))
    # Each credited event has the time of a poll of its key, so that one row per time holds both.
    both = polls.select(*KEYS, "_t", F.lit(0).alias("n")).unionByName(credited_events(timeliness).select(*KEYS, "_t", F.lit(1).alias("n")))
    cut, split = split_by_time(both, KEYS, "_t", rows_per_split, materialized_hot_keys(polls, KEYS, rows_per_split, "_t"))
    times = gather(cut, KEYS, split).groupBy("_split", *_BUCKET, "_t").agg(F.sum("n").alias("n"))
    rows = (
        times.groupBy("_split", *_BUCKET)
        .agg(F.sort_array(F.collect_list(F.struct("_t", "n"))).alias("polls"))
        .select("_split", *_BUCKET, F.col("polls._t").alias("times"), F.col("polls.n").alias("events"))
    )
    if split:
        path = scratch_path(expanded_sessions.sparkSession, "poll-times")
        rows.write.parquet(path)
        rows = expanded_sessions.sparkSession.read.parquet(path)
        rows = rows.join(_carry_choices(rows.where("_split"), gaps), _BUCKET, "left")
    else:
        rows = rows.withColumn("carry", F.lit(None).cast("array<struct<gap:long,before:long,after:long>>"))

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for channel, times, events, before, after in batch.itertuples(index=False):
                at, n = times[events > 0], events[events > 0]
                for i, gap in enumerate(gaps):
                    last, following = (None, None) if before is None else (before[i], after[i])
                    kept = kept_polls(times, gap, None if pd.isna(last) else int(last))
                    every = kept if pd.isna(following) else np.append(kept, int(following))
                    place = np.searchsorted(every, at)
                    seen = place < len(every)
                    delay = (every[place[seen]] - at[seen]) // MICROS_PER_SECOND
                    found.append((gap, channel, len(times), len(kept), n.sum(), n[~seen].sum(), (delay * n[seen]).sum(), delay.max(initial=-1)))
            columns = ["gap", "context", "polls", "kept", "events", "missed", "delay", "longest"]
            sums = pd.DataFrame(found, columns=columns).groupby(["gap", "context"], as_index=False)
            yield sums.agg({**dict.fromkeys(columns[2:-1], "sum"), "longest": "max"})

    given = rows.select("_k_channel", "times", "events", F.col("carry.before").alias("before"), F.col("carry.after").alias("after"))
    schema = "gap long, context string, polls long, kept long, events long, missed long, delay long, longest long"
    total = given.mapInPandas(simulate, schema).groupBy("gap", "context").agg(
        *[F.sum(c).alias(c) for c in ("polls", "kept", "events", "missed", "delay")], F.max("longest").alias("longest")
    )
    return total.select(
        (F.col("gap") / MICROS_PER_HOUR).cast("int").alias("interval_hours"),
        "context",
        F.col("polls").alias("poll_count"),
        F.col("kept").alias("kept_poll_count"),
        F.col("events").alias("event_count"),
        F.col("missed").alias("missed_count"),
        F.try_divide(F.col("delay").cast("double"), F.col("events") - F.col("missed")).alias("mean_delay_seconds"),
        F.when(F.col("longest") >= 0, F.col("longest")).alias("max_delay_seconds"),
    )


# --- better intervals --------------------------------------------------------------


def refresh_interval_plan(gaps: DataFrame, timeliness: DataFrame) -> DataFrame:
    """How often to poll each target and channel so that as many polls as now find events soonest.

    An event waits half an interval on average.  The sum of these waits is least, for a given number of polls, if intervals
    are proportional to the square root of polled time per event.  Targets without events keep their interval.
    ``gaps`` is the ``polling_gaps`` report.
    """
    polled = (micros("last_poll_at") - micros("first_poll_at")).cast("long")
    current = (
        gaps.where("poll_count > 1")
        .groupBy("target_id", "context")
        .agg(F.sum(F.col("poll_count") - 1).alias("gap_count"), (F.sum(polled) / MICROS_PER_SECOND).alias("_polled"))
    )
    events = credited_events(timeliness).groupBy(F.col("_k_target").alias("target_id"), F.col("_k_channel").alias("context"))
    both = current.join(events.agg(F.count("*").alias("event_count")), ["target_id", "context"], "left").fillna(0, ["event_count"])
    # One row per target and channel: few enough for one task.
    every = Window.partitionBy(F.lit(1))
    has_events = F.col("event_count") > 0
    weight = F.sum(F.when(has_events, F.sqrt(F.col("_polled") * F.col("event_count")))).over(every)
    polls = F.sum(F.when(has_events, F.col("gap_count"))).over(every)
    interval = F.col("_polled") / F.col("gap_count")
    planned = F.when(has_events, weight / polls * F.sqrt(F.try_divide(F.col("_polled"), F.col("event_count")))).otherwise(interval)
    return both.select(
        "target_id", "context", "gap_count", "event_count", interval.alias("current_interval_seconds"), planned.alias("planned_interval_seconds")
    )


# --- where polls go ------------------------------------------------------------------


def poll_value_by_target(sessions: DataFrame, timeliness: DataFrame, matches: DataFrame) -> DataFrame:
    """Per target and channel: polls that found an event, gave no answer, were on no schedule, or were quiet checks.

    A session belongs to the first of these that fits, judged by all its rows.  ``matches`` has ``session_id`` and
    ``punctuality``.  Everything known of a session meets in one aggregation by its id.
    """

    def known(ids: Column, groups: Column | None = None, **flags: Column) -> list[Column]:
        none = F.lit(None).cast("struct<target_type:string,target_id:long,channel:string>")
        said = [flags.get(name, F.lit(False)).alias(name) for name in ("found", "answered", "in_scope")]
        return [ids.alias("id"), (none if groups is None else groups).alias("group"), *said]

    group = F.struct(
        K.target_type().alias("target_type"), K.target_id().cast("long").alias("target_id"), F.upper("context").alias("channel")
    )
    answered = F.coalesce(F.col("status").isin(*K.USABLE_STATUSES), F.lit(False))
    rows = (
        sessions.select(*known(F.col("id"), group, answered=answered))
        .unionByName(timeliness.where("origin_session_id is not null").select(*known(F.col("origin_session_id"), found=F.lit(True))))
        .unionByName(matches.where(F.col("punctuality") == S.IN_SCOPE).select(*known(F.col("session_id"), in_scope=F.lit(True))))
    )
    flags = ("found", "answered", "in_scope")
    by_id = rows.groupBy("id").agg(F.collect_set("group").alias("groups"), *[F.max(c).alias(c) for c in flags])
    kind = (
        F.when(F.col("found"), F.lit("found"))
        .when(~F.col("answered"), F.lit("no_answer"))
        .when(~F.col("in_scope"), F.lit("off_schedule"))
        .otherwise(F.lit("quiet"))
    )
    polls = by_id.select(kind.alias("kind"), F.inline("groups"))
    counts = [F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in ("found", "no_answer", "off_schedule", "quiet")]
    return polls.groupBy("target_type", "target_id", "channel").agg(F.count("*").alias("poll_count"), *counts)


# --- jobs ----------------------------------------------------------------------------


def _expanded_once(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The expanded sessions, written so that the link join runs once, and the event timeliness built from them."""
    sessions, links = read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS)
    path = scratch_path(spark, "expanded-sessions")
    transaction_sessions(sessions, links).write.parquet(path)
    expanded = spark.read.parquet(path)
    hot = candidate_hot_keys(candidates_from_expanded(expanded))
    return expanded, event_timeliness(read_table(spark, source_dir, EVENTS), sessions, links, expanded_sessions=expanded, hot=hot)


def build_polling_interval_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    return polling_interval_simulation(*_expanded_once(spark, source_dir))


def build_refresh_interval_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    _, timeliness = _expanded_once(spark, source_dir)
    gaps = polling_gaps(read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS))
    return refresh_interval_plan(gaps, timeliness)


def build_poll_value_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    sessions, links = read_table(spark, source_dir, SESSIONS), read_table(spark, source_dir, LINKS)
    schedules = [read_table(spark, source_dir, name) for name in (TRANSACTION_SCHEDULES, SHIPMENT_SCHEDULES)]
    expanded, timeliness = _expanded_once(spark, source_dir)
    pairs = schedule_session_pairs(unified_schedules(*schedules, links), sessions, links, expanded_sessions=expanded)
    return poll_value_by_target(sessions, timeliness, pairs)
