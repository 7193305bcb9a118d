"""Hand-built cases for the two event-crediting rules: ties, duplicates, NULL keys, case, cut-off.

All rows below are made up for the tests.  Each case has its own transaction
id, so the cases share one set of tables.  Every case runs once through the
plain time line and once with every key split into tiny time buckets.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from pollfacts.plans.timeliness import event_facts, event_timeliness
from pollfacts.sources.schemas import EVENT_SCHEMA, SESSION_SCHEMA

AS_OF = dt.date(2027, 1, 1)
BASE = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2025, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
EXPORT = dt.datetime(2026, 7, 1, 2, 0, tzinfo=dt.timezone.utc)
TERMINAL = 7
STATUS = {"C": "COMPLETED", "N": "NO_DATA_FOUND", "F": "FAILED"}

# case -> (sessions as (id, minute, status code), event options, expected all-history, expected latest-two)
CASES = {
    1: ([(1, 0, "N"), (2, 10, "C")], {}, (2, 1), (2, 1)),
    2: ([(1, 0, "C"), (2, 10, "C"), (3, 20, "N")], {}, (2, 1), (None, 2)),
    3: ([(1, 0, "N"), (2, 10, "N")], {}, (None, 2), (None, 1)),
    4: ([(1, 10, "N")], {}, (None, 1), (None, None)),
    5: ([(1, 0, "C"), (2, 10, "F")], {}, (1, None), (1, None)),
    6: ([(1, 10, "C"), (2, 30, "C"), (3, 40, "C")], {}, (2, 1), (2, 1)),
    7: ([(1, 0, "C"), (2, 10, "C"), (3, 10, "C")], {}, (3, 1), (3, 2)),
    8: ([(1, 0, "C"), (2, 10, "C")], {"linked_twice": 2}, (2, 1), (2, 2)),
    9: ([(1, 10, "C")], {"context": "gate"}, (None, None), (None, None)),
    10: ([(1, 10, "C")], {"no_transaction": True}, (None, None), (None, None)),
    11: ([(1, 10, "C")], {"source": "rail"}, (None, None), (None, None)),
    12: ([(1, 0, "N"), (2, 10, "C")], {"old": True}, (2, 1), (None, None)),
}


def _tables(spark):
    sessions, events, links = [], [], []
    for case, (rows, opts, _, _) in CASES.items():
        tx = 1000 + case
        start = OLD if opts.get("old") else BASE
        for sid, minute, code in rows:
            session_id = case * 100 + sid
            shipment = None
            session_tx = tx
            if opts.get("linked_twice") == sid:
                shipment, session_tx = 5000 + case, None
            if opts.get("no_transaction"):
                session_tx = None
            sessions.append(
                (
                    session_id,
                    start + dt.timedelta(minutes=minute),
                    opts.get("context", "GATE"),
                    STATUS[code],
                    TERMINAL,
                    None,
                    session_tx,
                    shipment,
                    EXPORT,
                )
            )
        if opts.get("linked_twice"):
            links += [(1, 5000 + case, tx, BASE), (2, 5000 + case, tx, BASE)]
        events.append(
            (
                case,
                start + dt.timedelta(minutes=30),
                None if opts.get("no_transaction") else tx,
                opts.get("source", "bulk gate"),
                None,
                TERMINAL,
                "GATE_IN",
                None,
                False,
                "{}",
            )
        )
    link_schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("shipment_id", T.LongType()),
            T.StructField("containertransaction_id", T.LongType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    )
    return (
        spark.createDataFrame(events, EVENT_SCHEMA),
        spark.createDataFrame(sessions, SESSION_SCHEMA),
        spark.createDataFrame(links, link_schema),
    )


def _ids(row, case):
    def local(v):
        return None if v is None else v - case * 100

    return local(row["origin_session_id"]), local(row["previous_session_id"])


@pytest.mark.parametrize("rows_per_split", [1_000_000, 1])
def test_all_history_rule(spark, rows_per_split):
    events, sessions, links = _tables(spark)
    out = {r["id"]: r for r in event_timeliness(events, sessions, links, rows_per_split=rows_per_split).collect()}
    assert len(out) == len(CASES)
    for case, (_, _, expected, _) in CASES.items():
        assert _ids(out[case], case) == expected, f"case {case}"
        assert "data" not in out[case].asDict()


@pytest.mark.parametrize("rows_per_split", [1_000_000, 1])
def test_latest_two_rule(spark, rows_per_split):
    events, sessions, links = _tables(spark)
    out = {
        r["id"]: r
        for r in event_facts(events, sessions, links, as_of=AS_OF, rows_per_split=rows_per_split).collect()
    }
    assert len(out) == len(CASES)
    for case, (_, _, _, expected) in CASES.items():
        assert _ids(out[case], case) == expected, f"case {case}"


def test_previous_is_strictly_before_origin(spark, sf001):
    from pollfacts.plans.timeliness import build_event_timeliness

    df = build_event_timeliness(spark, sf001)
    bad = df.where(
        (df.previous_session_created_at >= df.origin_session_created_at)
        | (df.origin_session_created_at > df.created_at)
    ).count()
    assert bad == 0
    assert df.count() == spark.read.parquet(f"{sf001}/container_events.parquet").count()
