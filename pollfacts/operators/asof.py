"""Backward as-of matching of events to the polling sessions before them.

Spark has no as-of join, and pairing every event with every earlier session of
its key grows as events times sessions per key.  Instead, events and candidate
sessions of one key are merged into a single time line and scanned once with
running window aggregates, which is linear after the sort:

* range frames ending at the current row include sessions at the event's exact
  time, which count as earlier;
* ordering is by (created_at, session id), the greater id being newer;
* a running ``max`` over ``struct(created_at, id, ...)`` finds the newest
  qualifying session and carries its payload.

Hot keys are cut into contiguous time buckets (:func:`split_by_time`), so each
window partition is bounded.  A bucket's result is the in-bucket running value
combined with a carry from the earlier buckets of its key; the carries come
from per-bucket summaries of the hot keys only, which are tiny (one row per
bucket).

Both inputs must carry the key columns under the same names, with no NULLs
(NULL keys never match; callers route those rows around the time line), and:

* events: ``_t`` (epoch microseconds) and ``_event`` (a struct of the columns
  to return);
* candidates: ``_t``, ``_ts`` (created_at), ``_sid`` (session id),
  ``_completed`` (boolean).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollfacts.operators.skew import COMPUTE, ROWS_PER_SPLIT, gather, split_by_time


def _timeline(events: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events and sessions under each other; a row without ``_event`` is a session, created at ``_t``."""
    event_type = events.schema["_event"].dataType
    sid_type = candidates.schema["_sid"].dataType
    ev = events.select(
        *keys,
        "_t",
        "_event",
        F.lit(None).cast(sid_type).alias("_sid"),
        F.lit(None).cast("boolean").alias("_completed"),
    )
    se = candidates.select(
        *keys,
        "_t",
        F.lit(None).cast(event_type).alias("_event"),
        "_sid",
        "_completed",
    )
    return ev.unionByName(se)


def _with_carry(events: DataFrame, carry: DataFrame | None, keys: Sequence[str], columns: dict[str, object]) -> DataFrame:
    """Attach per-bucket carries to event rows; without split keys every carry is NULL."""
    if carry is None:
        for name, dtype in columns.items():
            events = events.withColumn(name, F.lit(None).cast(dtype))
        return events
    return events.join(carry, [*keys, "_split", "_bucket"], "left")


def _is_session() -> Column:
    return F.col("_event").isNull()


def _windows(keys: Sequence[str]):
    part = [*keys, "_split", "_bucket"]
    by_time = Window.partitionBy(*part).orderBy("_t")
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_before = by_time.rangeBetween(Window.unboundedPreceding, -1)
    prior_buckets = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    return part, by_time, upto, strictly_before, prior_buckets


def all_history_boundaries(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
    hot: DataFrame | None | str = COMPUTE,
) -> DataFrame:
    """Origin and previous session of each event, over all earlier candidates.

    Origin: the newest 'COMPLETED' candidate at or before the event.  Previous:
    the newest candidate strictly earlier in time than the origin, or the
    newest candidate of all when there is no origin.  Returns the event rows
    with ``_origin`` and ``_previous`` structs of (t, id), NULL when absent.
    """
    tl, split = split_by_time(
        _timeline(events, candidates, keys), keys, "_t", rows_per_split, hot
    )
    tl = gather(tl, keys, split)
    created_at = F.timestamp_micros("_t").cast(candidates.schema["_ts"].dataType)
    part, _, upto, strictly_before, prior = _windows(keys)

    session = F.when(_is_session(), F.struct(created_at.alias("t"), F.col("_sid").alias("id")))
    tl = tl.withColumn("_s", session).withColumn("_before", F.max("_s").over(strictly_before))
    origin_row = F.when(
        _is_session() & F.col("_completed"),
        F.struct(created_at.alias("t"), F.col("_sid").alias("id"), F.col("_before").alias("before")),
    )
    tl = (
        tl.withColumn("_o", origin_row)
        .withColumn("_origin_l", F.max("_o").over(upto))
        .withColumn("_latest_l", F.max("_s").over(upto))
    )

    # Carries for hot keys: the newest session, and the newest completed
    # session with its predecessor, of all earlier buckets.
    carry_types = {"_carry_any": tl.schema["_s"].dataType, "_carry_origin": tl.schema["_o"].dataType}
    summary = (
        tl.where(F.col("_split"))
        .groupBy(*keys, "_bucket")
        .agg(F.max("_s").alias("_bucket_latest"), F.max("_o").alias("_bucket_origin"))
        .withColumn("_carry_any", F.max("_bucket_latest").over(prior))
    )
    bo = F.col("_bucket_origin")
    summary = summary.withColumn(
        "_bucket_origin_g",
        F.when(
            bo.isNotNull(),
            F.struct(
                bo["t"].alias("t"),
                bo["id"].alias("id"),
                F.greatest(bo["before"], F.col("_carry_any")).alias("before"),
            ),
        ),
    ).withColumn("_carry_origin", F.max("_bucket_origin_g").over(prior))
    carry = summary.select(
        *keys, "_bucket", F.lit(True).alias("_split"), "_carry_any", "_carry_origin"
    )
    ev = _with_carry(tl.where(~_is_session()), carry if split else None, keys, carry_types)
    ol = F.col("_origin_l")
    origin_local = F.when(
        ol.isNotNull(),
        F.struct(
            ol["t"].alias("t"),
            ol["id"].alias("id"),
            F.greatest(ol["before"], F.col("_carry_any")).alias("before"),
        ),
    )
    origin = F.coalesce(origin_local, F.col("_carry_origin"))
    latest = F.coalesce(F.col("_latest_l"), F.col("_carry_any"))
    ev = ev.withColumn("_origin_full", origin)
    previous = F.when(
        F.col("_origin_full").isNotNull(), F.col("_origin_full")["before"]
    ).otherwise(latest)
    return ev.select(
        *keys,
        "_event",
        F.when(
            F.col("_origin_full").isNotNull(),
            F.struct(F.col("_origin_full")["t"].alias("t"), F.col("_origin_full")["id"].alias("id")),
        ).alias("_origin"),
        previous.alias("_previous"),
    )


def newest_two_candidates(
    events: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    rows_per_split: int = ROWS_PER_SPLIT,
    hot: DataFrame | None | str = COMPUTE,
) -> DataFrame:
    """The newest and second-newest candidate rows at or before each event.

    Candidate rows are ordered by (created_at, id, completed), so among rows
    tied on (created_at, id) a 'COMPLETED' row is newer.  Copies of one
    session (repeated link or session rows) are separate rows and can fill
    both places.  Returns the event rows with ``_newest`` and ``_second``
    structs of (t, id, c), ``c`` being 1 for 'COMPLETED', and ``_count``, the
    number of candidate rows.
    """
    tl, split = split_by_time(
        _timeline(events, candidates, keys), keys, "_t", rows_per_split, hot
    )
    tl = gather(tl, keys, split)
    created_at = F.timestamp_micros("_t").cast(candidates.schema["_ts"].dataType)
    part, _, upto, _, prior = _windows(keys)
    flag = F.col("_completed").cast("int")
    row_order = (
        Window.partitionBy(*part)
        .orderBy("_t", "_sid", flag)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    s = F.when(
        _is_session(),
        F.struct(created_at.alias("t"), F.col("_sid").alias("id"), flag.alias("c")),
    )
    tl = tl.withColumn("_s", s).withColumn("_pred", F.last("_s", ignorenulls=True).over(row_order))
    with_pred = F.when(
        _is_session(),
        F.struct(
            created_at.alias("t"),
            F.col("_sid").alias("id"),
            flag.alias("c"),
            F.col("_pred").alias("pred"),
        ),
    )
    one = F.when(_is_session(), F.lit(1)).otherwise(F.lit(0))
    tl = (
        tl.withColumn("_n", with_pred)
        .withColumn("_newest_l", F.max("_n").over(upto))
        .withColumn("_count_l", F.sum(one).over(upto))
    )

    carry_types = {
        "_carry_newest": tl.schema["_n"].dataType,
        "_carry_last": tl.schema["_s"].dataType,
        "_carry_count": "long",
    }
    summary = (
        tl.where(F.col("_split"))
        .groupBy(*keys, "_bucket")
        .agg(
            F.max("_s").alias("_bucket_last"),
            F.max("_n").alias("_bucket_newest"),
            F.sum(one).alias("_bucket_count"),
        )
        .withColumn("_carry_last", F.max("_bucket_last").over(prior))
        .withColumn("_carry_count", F.sum("_bucket_count").over(prior))
    )
    bn = F.col("_bucket_newest")
    summary = summary.withColumn(
        "_bucket_newest_g",
        F.when(
            bn.isNotNull(),
            F.struct(
                bn["t"].alias("t"),
                bn["id"].alias("id"),
                bn["c"].alias("c"),
                F.coalesce(bn["pred"], F.col("_carry_last")).alias("pred"),
            ),
        ),
    ).withColumn("_carry_newest", F.max("_bucket_newest_g").over(prior))
    carry = summary.select(
        *keys, "_bucket", F.lit(True).alias("_split"), "_carry_newest", "_carry_last", "_carry_count"
    )
    ev = _with_carry(tl.where(~_is_session()), carry if split else None, keys, carry_types)
    nl = F.col("_newest_l")
    newest_local = F.when(
        nl.isNotNull(),
        F.struct(
            nl["t"].alias("t"),
            nl["id"].alias("id"),
            nl["c"].alias("c"),
            F.coalesce(nl["pred"], F.col("_carry_last")).alias("pred"),
        ),
    )
    ev = ev.withColumn("_newest_full", F.coalesce(newest_local, F.col("_carry_newest")))
    nf = F.col("_newest_full")
    return ev.select(
        *keys,
        "_event",
        F.when(
            nf.isNotNull(),
            F.struct(nf["t"].alias("t"), nf["id"].alias("id"), nf["c"].alias("c")),
        ).alias("_newest"),
        nf["pred"].alias("_second"),
        (F.col("_count_l") + F.coalesce(F.col("_carry_count"), F.lit(0))).cast("long").alias("_count"),
    )
