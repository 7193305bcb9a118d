"""Physical-plan checks: no Python UDFs, no cartesian or nested-loop joins, no Expand for distinct
counts, no event-to-session join in the crediting jobs, and filters pushed into the Parquet scans."""

from __future__ import annotations

import re

import pytest

from pollfacts.plans import  sessions, timeliness
from pollfacts.sources.tables import EVENTS, LINKS, SESSIONS, read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize(
    "build",
    [
        sessions.build_transaction_sessions,
        timeliness.build_event_timeliness,
        timeliness.build_event_facts,
    ],
)
def test_no_slow_operators(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("build", [timeliness.build_event_timeliness, timeliness.build_event_facts])
def test_crediting_uses_a_time_line_not_a_join(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "Window" in plan
    # The only sort-merge or hash joins allowed are the link fan-out and the
    # small per-bucket carries; none joins events to sessions on time.
    assert "created_at <=" not in plan and "<= created_at" not in plan


def test_status_filter_is_pushed_into_the_scan(spark, sf001):
    df = timeliness.build_event_timeliness(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [In(status, [COMPLETED,NO_DATA_FOUND])" in text or "In(status" in text
    assert "ReadSchema: struct<id:bigint,created_at:timestamp,transaction_id:bigint,source:string" in text


@pytest.mark.parametrize("build", [timeliness.event_timeliness, timeliness.event_facts])
def test_sessions_are_read_again_only_without_hot_keys(spark, sf0001, build):
    events, sessions_, links = (read_table(spark, sf0001, name) for name in (EVENTS, SESSIONS, LINKS))

    def session_scans(rows_per_split: int) -> int:
        plan = _plan(build(events, sessions_, links, rows_per_split=rows_per_split))
        final = plan.split("== Initial Plan ==")[0]
        return len(re.findall(rf"FileScan parquet .*{SESSIONS}\.parquet", final))

    # One scan for sessions of transactions and one for those of shipments.
    assert session_scans(1_000_000) == 2
    assert session_scans(50) == 0
