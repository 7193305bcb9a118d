"""The daily entry point: check the sources, then build and write all five fact tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pollfacts.plans.activity import session_activity
from pollfacts.plans.schedules import refresh_facts
from pollfacts.plans.sessions import transaction_sessions
from pollfacts.plans.timeliness import (
    REPORT_AS_OF,
    candidate_hot_keys,
    candidates_from_expanded,
    event_facts,
    event_timeliness,
)
from pollfacts.sources.schemas import assert_sources_usable
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import (
    EVENTS,
    LINKS,
    SESSIONS,
    SHIPMENT_SCHEDULES,
    TRANSACTION_SCHEDULES,
    read_table,
    write_parquet,
)

FACT_TABLES = ("session_activity", "transaction_sessions", "refresh_facts", "event_timeliness", "event_facts")


def daily_fact_build(
    spark: SparkSession, source_dir: str, output_dir: str, as_of: _dt.date | None = None
) -> DataFrame:
    """Build the five fact tables from one export and write each to ``<output_dir>/<table>``.

    The source schemas are checked before anything is written.  Every table is
    written in overwrite mode, so a rerun after a stop at any point replaces
    partial output with the complete table.  Returns one row per fact table
    with the number of rows written, counted from the written files.
    """
    assert_sources_usable(spark, source_dir)
    sessions = read_table(spark, source_dir, SESSIONS)
    links = read_table(spark, source_dir, LINKS)
    events = read_table(spark, source_dir, EVENTS)
    tx_sched = read_table(spark, source_dir, TRANSACTION_SCHEDULES)
    ship_sched = read_table(spark, source_dir, SHIPMENT_SCHEDULES)
    base = output_dir.rstrip("/")
    counts = []

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/{name}"
        write_parquet(df, path, "overwrite")
        written = spark.read.parquet(path)
        counts.append((name, written.count()))
        return written

    write("session_activity", session_activity(sessions))
    # The expanded sessions are written first and read back by the jobs that
    # need them, so the link fan-out runs once for the whole build.
    expanded = write("transaction_sessions", transaction_sessions(sessions, links))
    write("refresh_facts", refresh_facts(tx_sched, ship_sched, sessions, links, expanded_sessions=expanded))
    # Both event jobs split the same hot keys, found once from the written candidates.
    hot = candidate_hot_keys(candidates_from_expanded(expanded))
    write("event_timeliness", event_timeliness(events, sessions, links, expanded_sessions=expanded, hot=hot))
    write("event_facts", event_facts(events, sessions, links, as_of, expanded_sessions=expanded, hot=hot))
    return spark.createDataFrame(counts, "fact_table string, row_count bigint")


def build_daily_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily build into a fresh folder under the shared checkpoint folder, pinned to the report date."""
    return daily_fact_build(spark, source_dir, scratch_path(spark, "daily-facts"), REPORT_AS_OF)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``build.py SOURCE_DIR OUTPUT_DIR [--as-of DATE]``, run by spark-submit or python -m."""
    import argparse

    parser = argparse.ArgumentParser(description="Build the five polling fact tables from one export.")
    parser.add_argument("source_dir", help="folder holding one Parquet table per source")
    parser.add_argument("output_dir", help="folder to write the five fact tables into")
    parser.add_argument("--as-of", help="as-of date (YYYY-MM-DD) of the look-back facts; default: today")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pollfacts-daily-build").getOrCreate()
    as_of = _dt.date.fromisoformat(args.as_of) if args.as_of else None
    for row in daily_fact_build(spark, args.source_dir, args.output_dir, as_of).collect():
        print(f"{row['fact_table']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
