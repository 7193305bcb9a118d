"""How fresh the news of scheduled containers was, day by day: the headline measure of the polling system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.functions import keys as K
from pollfacts.functions import schedules as S
from pollfacts.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, micros
from pollfacts.operators.skew import ROWS_PER_SPLIT, gather, split_by_time
from pollfacts.plans.schedules import unified_schedules
from pollfacts.plans.sessions import transaction_sessions
from pollfacts.sources.tables import LINKS, SESSIONS, SHIPMENT_SCHEDULES, TRANSACTION_SCHEDULES, read_table

MAX_AGE_HOURS = 48
_KEYS = ["transaction_id", "target_id", "channel"]


def daily_freshness(
    schedules: DataFrame,
    expanded_sessions: DataFrame,
    max_age_hours: int = MAX_AGE_HOURS,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Per UTC day and channel: keys tracked, hours tracked, and hours in which the last success was recent.

    A transaction, target and channel is tracked while a schedule for it lives, and fresh for ``max_age_hours`` after each successful
    poll.  Both are stretches of time that may overlap.  Their begins and ends are put on one time line per key, where running
    totals tell how many stretches are open; only the time between two neighbours on the line is ever cut into days.

    ``schedules`` are unified schedules, ``expanded_sessions`` the ``transaction_sessions`` table.  Keys with a null part count nowhere.
    """

    def ends(rows: DataFrame, channel: str, begin: Column, end: Column, kind: str) -> DataFrame:
        change = lambda t, by: F.struct(t.alias("_t"), *[F.lit(by if k == kind else 0).alias(k) for k in ("tracked", "fresh")])
        key = ["transaction_id", "target_id", F.upper(channel).alias("channel")]
        return rows.where(begin < end).select(*key, F.inline(F.array(change(begin, 1), change(end, -1))))

    polled = micros("created_at")
    points = ends(schedules, "target_type", polled, micros(S.lifetime_end()), "tracked").unionByName(
        ends(expanded_sessions.where(F.col("status") == K.COMPLETED), "context", polled, polled + max_age_hours * MICROS_PER_HOUR, "fresh")
    )
    line, split = split_by_time(points.dropna(subset=_KEYS), _KEYS, "_t", rows_per_split)
    # Points of the same time lie in the same bucket, so they can be summed up after the split.
    line = gather(line, _KEYS, split).groupBy(*_KEYS, "_split", "_bucket", "_t").agg(*[F.sum(c).alias(c) for c in ("tracked", "fresh")])
    place = Window.partitionBy(*_KEYS, "_split", "_bucket").orderBy("_t")
    so_far = place.rowsBetween(Window.unboundedPreceding, 0)
    open_now = line.select(
        *_KEYS, "_split", "_bucket", "_t", F.lead("_t").over(place).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("tracked", "fresh")]
    )
    if split:
        # Stretches still open from earlier buckets of the key, and where its next bucket begins.
        buckets = Window.partitionBy(*_KEYS).orderBy("_bucket")
        earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
        carry = (
            line.where("_split")
            .groupBy(*_KEYS, "_bucket")
            .agg(F.min("_t").alias("begin"), F.sum("tracked").alias("t"), F.sum("fresh").alias("f"))
            .select(
                *_KEYS,
                "_bucket",
                F.lit(True).alias("_split"),
                F.lead("begin").over(buckets).alias("next_begin"),
                F.sum("t").over(earlier).alias("t"),
                F.sum("f").over(earlier).alias("f"),
            )
        )
        open_now = open_now.join(carry, [*_KEYS, "_split", "_bucket"], "left").withColumns(
            {
                "until": F.coalesce("until", "next_begin"),
                "tracked": F.col("tracked") + F.coalesce("t", F.lit(0)),
                "fresh": F.col("fresh") + F.coalesce("f", F.lit(0)),
            }
        )

    day = lambda t: F.floor(t / F.lit(MICROS_PER_DAY)).cast("int")
    days = F.sequence(day(F.col("_t")), day(F.col("until") - 1))
    pieces = open_now.where("tracked > 0 and until is not null").select(*_KEYS, "_t", "until", "fresh", F.explode(days).alias("day"))
    start = F.col("day").cast("long") * MICROS_PER_DAY
    length = F.least(F.col("until"), start + MICROS_PER_DAY) - F.greatest(F.col("_t"), start)
    per_key = pieces.groupBy(*_KEYS, "day").agg(F.sum(length).alias("tracked"), F.sum(F.when(F.col("fresh") > 0, length).otherwise(0)).alias("fresh"))
    total = per_key.groupBy("day", "channel").agg(F.count("*").alias("key_count"), F.sum("tracked").alias("tracked"), F.sum("fresh").alias("fresh"))
    return total.select(
        F.date_from_unix_date("day").alias("day"),
        "channel",
        "key_count",
        (F.col("tracked") / MICROS_PER_HOUR).alias("tracked_hours"),
        (F.col("fresh") / MICROS_PER_HOUR).alias("fresh_hours"),
        (F.col("fresh") / F.col("tracked")).alias("fresh_ratio"),
    )


def build_daily_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    links = read_table(spark, source_dir, LINKS)
    schedules = [read_table(spark, source_dir, name) for name in (TRANSACTION_SCHEDULES, SHIPMENT_SCHEDULES)]
    return daily_freshness(unified_schedules(*schedules, links), transaction_sessions(read_table(spark, source_dir, SESSIONS), links))
