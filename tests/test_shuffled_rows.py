"""How often the jobs over whole session histories shuffle them, and that hot keys change no result."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pollfacts.operators import skew
from pollfacts.plans import  freshness, planning, quality, timeliness
from pollfacts.sources.tables import LINKS, SESSIONS, read_table
from pollfacts.streaming import jobs


def _shuffles(df) -> int:
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"\bExchange (?:hash|range|RoundRobin)", final))


def test_the_search_for_hot_keys_counts_bins_not_keys(spark):
    cold = spark.range(100_000).select(F.col("id").alias("key"))
    assert skew.hot_keys(cold, ["key"], 1_000) is None
    hot = cold.unionByName(spark.range(2_000).select(F.lit(7).cast("long").alias("key")))
    assert [tuple(r) for r in skew.hot_keys(hot, ["key"], 1_000).collect()] == [(7, 2_001)]


def test_a_time_line_is_shuffled_once(spark, sf0001):
    df = timeliness.build_event_timeliness(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_key = re.findall(r"Exchange hashpartitioning\(_k_tx[^\n]*", final)
    assert len(by_key) == 1 and "REPARTITION" in by_key[0]


def test_tracked_and_fresh_times_are_shuffled_once(spark, sf0001):
    df = freshness.build_daily_freshness(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not re.search(r"Exchange hashpartitioning\(transaction_id[^\n]* _t#", final)


def _written(monkeypatch) -> list[str]:
    """The names of the scratch tables that the splitting of hot keys writes from now on."""
    names, scratch_path = [], skew.scratch_path
    monkeypatch.setattr(skew, "scratch_path", lambda spark, name: names.append(name) or scratch_path(spark, name))
    return names


def test_outcome_streaks_write_no_second_time_line(spark, sf0001, monkeypatch):
    written = _written(monkeypatch)
    quality.session_outcome_streaks(read_table(spark, sf0001, SESSIONS), read_table(spark, sf0001, LINKS), 50)
    assert "hot-keys" in written and "time-line" not in written


def test_interval_simulation_writes_no_time_line(spark, sf0001, monkeypatch):
    expanded, credited = planning._expanded_once(spark, sf0001)
    written = _written(monkeypatch)
    planning.polling_interval_simulation(expanded, credited, rows_per_split=50)
    assert "hot-keys" in written and "time-line" not in written


@pytest.mark.parametrize(
    "module, build",
    [
        (timeliness, timeliness.build_timeliness_rule_diff),
        (jobs, jobs.build_streaming_event_facts),
    ],
)
def test_hot_keys_are_searched_once_among_stored_candidates(spark, sf0001, monkeypatch, module, build):
    calls, search = [], timeliness.candidate_hot_keys
    monkeypatch.setattr(module, "candidate_hot_keys", lambda *a: calls.append(a) or search(*a))
    build(spark, sf0001)
    assert len(calls) == 1
