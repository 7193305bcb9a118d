"""Streaming jobs: stop after part of the input, restart from the checkpoint with the rest, and
compare with the batch job over the whole input.  Arrival order is shuffled across files."""

from __future__ import annotations

import tempfile

import pytest
from helpers import rows
from pyspark.sql import functions as F

from pollfacts.plans import  sessions, timeliness
from pollfacts.streaming import jobs


def _stage(spark, source_dir: str, parts: int):
    """Copy the sources into a scratch folder, the streamed tables split into ``parts`` files each."""
    staged = tempfile.mkdtemp(prefix="pollfacts-stream-src-")
    for name in ("shipment_transactions", "transaction_refresh_schedules", "shipment_refresh_schedules"):
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(f"{staged}/{name}")
    pending = {}
    for name in ("polling_sessions", "container_events"):
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        # Shuffle rows so that later rows may precede earlier ones in time.
        chunks = df.withColumn("_chunk", F.pmod(F.xxhash64("id", "created_at"), F.lit(parts)))
        pending[name] = [chunks.where(F.col("_chunk") == i).drop("_chunk") for i in range(parts)]
    return staged, pending


def _deliver(staged, pending, name, i):
    pending[name][i].write.mode("append").parquet(f"{staged}/{name}")


def _run_in_two_steps(spark, source_dir, runner, streamed):
    staged, pending = _stage(spark, source_dir, 4)
    root = tempfile.mkdtemp(prefix="pollfacts-stream-out-")
    for i in (3, 1):
        for name in streamed:
            _deliver(staged, pending, name, i)
    runner(spark, staged, root)
    for i in (0, 2):
        for name in streamed:
            _deliver(staged, pending, name, i)
    return runner(spark, staged, root)


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.select(*a.columns).toPandas())


def test_streaming_transaction_sessions_restart(spark, sf0001):
    out = _run_in_two_steps(spark, sf0001, jobs.streaming_transaction_sessions, ["polling_sessions"])
    _same(out, sessions.build_transaction_sessions(spark, sf0001))


def test_streaming_event_timeliness_restart(spark, sf0001):
    out = _run_in_two_steps(
        spark, sf0001, jobs.streaming_event_timeliness, ["polling_sessions", "container_events"]
    )
    _same(out, timeliness.build_event_timeliness(spark, sf0001))


def test_streaming_event_facts_restart(spark, sf0001):
    def runner(s, d, r):
        return jobs.streaming_event_facts(s, d, r, timeliness.REPORT_AS_OF)

    out = _run_in_two_steps(spark, sf0001, runner, ["polling_sessions", "container_events"])
    _same(out, timeliness.build_event_facts(spark, sf0001))


def test_streaming_latest_session_state_restart(spark, sf0001):
    from pollfacts.plans import quality

    out = _run_in_two_steps(spark, sf0001, jobs.streaming_latest_session_state, ["polling_sessions"])
    expected = quality.build_latest_session_state(spark, sf0001)
    assert out.count() == expected.count()
    # Ties on export and finality may pick either version; compare the deciding columns.
    cols = ["id", "_export_timestamp"]
    _same(out.select(*cols), expected.select(*cols))


@pytest.mark.parametrize(
    "runner", [jobs.streaming_session_activity, jobs.streaming_daily_polling_volume, jobs.streaming_refresh_facts]
)
def test_group_facts_keep_no_state_in_executors(spark, sf0001, tmp_path, runner):
    runner(spark, sf0001, str(tmp_path))
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_delta_log_compaction_and_replay(spark):
    from pollfacts.sources.storage import scratch_path
    from pollfacts.sources.storage import DeltaLog, fold_by

    # Made-up per-batch deltas: key k, a count to sum and a value to keep the least of.
    batches = [[("a", 1, 5), ("b", 2, 7)], [("a", 3, 4)], [("c", 1, 9)], [("b", 1, 1)], [("a", 2, 8)]]
    log = DeltaLog(spark, scratch_path(spark, "test-delta-log"), fold_by(["k"], {"n": "sum", "m": "min"}), 2)
    for i, rows_ in enumerate(batches):
        log.append(spark.createDataFrame(rows_, "k string, n long, m long"), i)
    # Replaying batch 3 (after it was compacted into the base) must not count it twice.
    log.append(spark.createDataFrame(batches[3], "k string, n long, m long"), 3)
    got = {r["k"]: (r["n"], r["m"]) for r in log.read().collect()}
    assert got == {"a": (6, 4), "b": (3, 1), "c": (1, 9)}
    assert log.base.latest_version() == 4


@pytest.mark.parametrize("first, second", [("container_events", "polling_sessions"), ("polling_sessions", "container_events")])
def test_one_stream_arrives_before_the_other(spark, sf0001, first, second):
    staged, pending = _stage(spark, sf0001, 1)
    root = tempfile.mkdtemp(prefix="pollfacts-stream-out-")
    pending[second][0].limit(0).write.parquet(f"{staged}/{second}")
    _deliver(staged, pending, first, 0)
    jobs.streaming_event_timeliness(spark, staged, root)
    _deliver(staged, pending, second, 0)
    out = jobs.streaming_event_timeliness(spark, staged, root)
    _same(out, timeliness.build_event_timeliness(spark, sf0001))
