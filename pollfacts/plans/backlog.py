"""The backlog of overdue refreshes, day by day, from the history of schedule states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollfacts.functions import schedules as S
from pollfacts.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, micros
from pollfacts.sources.tables import SHIPMENT_SCHEDULE_HISTORY, TRANSACTION_SCHEDULE_HISTORY, read_table

MIN_OVERDUE_SECONDS = 86_400


def schedule_delay_history(
    transaction_history: DataFrame, shipment_history: DataFrame, min_overdue_seconds: int = MIN_OVERDUE_SECONDS
) -> DataFrame:
    """Per UTC day and schedule kind: schedules known, pending, and overdue by more than ``min_overdue_seconds``.

    A state holds at the end of every day from its export to the day before the schedule's next one.  Such a stretch of days
    is noted as one more schedule on its first day and one less after its last, so that the work grows with the
    number of states and not with schedules times days; running totals over the days give the counts.
    """
    day = lambda t: F.floor(t / F.lit(MICROS_PER_DAY)).cast("int")

    def states(history: DataFrame, kind: str) -> DataFrame:
        return history.select(
            F.lit(kind).alias("schedule_kind"),
            "schedule_id",
            "id",
            micros("_export_timestamp").alias("exported"),
            F.coalesce(S.refresh_pending(), F.lit(False)).alias("pending"),
            day(micros("next_refresh_at") + F.lit(min_overdue_seconds * MICROS_PER_SECOND)).alias("overdue_from"),
        )

    both = states(transaction_history, "transaction").unionByName(states(shipment_history, "shipment"))
    in_order = Window.partitionBy("schedule_kind", "schedule_id").orderBy("exported", "id")
    stretches = both.select(
        "schedule_kind", "pending", "overdue_from", day(F.col("exported")).alias("begin"), F.lead(day(F.col("exported"))).over(in_order).alias("end")
    ).where("end is null or end > begin")

    overdue = F.col("pending") & (F.col("end").isNull() | (F.col("overdue_from") < F.col("end")))
    change = lambda at, known, pending, late: F.struct(
        at.alias("at"), known.cast("long").alias("known"), pending.cast("long").alias("pending"), late.cast("long").alias("late")
    )
    one, none, is_pending, is_late = F.lit(1), F.lit(0), F.col("pending").cast("int"), overdue.cast("int")
    changes = F.array(
        change(F.col("begin"), one, is_pending, none),
        change(F.greatest("begin", "overdue_from"), none, none, is_late),
        change(F.col("end"), -one, -is_pending, -is_late),
    )
    totals = ["known", "pending", "late"]
    per_day = (
        stretches.select("schedule_kind", F.inline(changes))
        .where("at is not null")
        .groupBy("schedule_kind", "at")
        .agg(*[F.sum(c).alias(c) for c in totals])
    )

    days = both.agg(F.explode(F.sequence(day(F.min("exported")), day(F.max("exported")))).alias("at"))
    kinds = F.explode(F.array(F.lit("transaction"), F.lit("shipment"))).alias("schedule_kind")
    so_far = Window.partitionBy("schedule_kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select("at", kinds).join(per_day, ["schedule_kind", "at"], "left")
    count = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return running.select(
        F.date_from_unix_date("at").alias("day"),
        "schedule_kind",
        count("known").alias("schedule_count"),
        count("pending").alias("pending_count"),
        count("late").alias("overdue_count"),
    )


def build_schedule_delay_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule_delay_history(
        read_table(spark, source_dir, TRANSACTION_SCHEDULE_HISTORY), read_table(spark, source_dir, SHIPMENT_SCHEDULE_HISTORY)
    )
