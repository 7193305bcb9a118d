"""Hand-built cases for session expansion and session activity: links, NULL keys, repeats.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T
from pollfacts.plans.quality import session_outcome_streaks
from pollfacts.plans.sessions import transaction_sessions
from pollfacts.sources.schemas import SESSION_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
LINK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("shipment_id", T.LongType()),
        T.StructField("containertransaction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def _session(sid, tx, ship, terminal=7, line=None, status="COMPLETED", minute=0):
    return (sid, T0 + dt.timedelta(minutes=minute), "GATE", status, terminal, line, tx, ship, T0)


def _frames(spark):
    sessions = [
        _session(1, 11, 900),  # transaction and shipment both set
        _session(2, None, 901),  # shipment with three links
        _session(3, None, 902),  # shipment with no link
        _session(4, None, None),  # neither entity key
        _session(5, 12, None, terminal=None, line=None),  # neither target key
        _session(6, None, 903),  # shipment whose link appears twice
        _session(7, 13, None),  # the same session row twice
        _session(7, 13, None),
        _session(8, 14, None, status="NO_DATA_FOUND"),  # never successful
    ]
    links = [
        (1, 901, 21, T0),
        (2, 901, 22, T0),
        (3, 901, 23, T0),
        (4, 903, 31, T0),
        (5, 903, 31, T0),
    ]
    return spark.createDataFrame(sessions, SESSION_SCHEMA), spark.createDataFrame(links, LINK_SCHEMA)


def test_transaction_sessions_cases(spark):
    sessions, links = _frames(spark)
    rows = [(r["id"], r["transaction_id"], r["derived_from_shipment"]) for r in transaction_sessions(sessions, links).collect()]
    assert sorted(rows, key=str) == sorted(
        [
            (1, 11, None),
            (2, 21, 901),
            (2, 22, 901),
            (2, 23, 901),
            (3, None, 902),
            (4, None, None),
            (5, 12, None),
            (6, 31, 903),
            (6, 31, 903),
            (7, 13, None),
            (7, 13, None),
            (8, 14, None),
        ],
        key=str,
    )


def test_streaks_count_a_poll_once(spark):
    """Made-up polls of one shipment, linked twice: a success, a failure exported again unchanged, and one that ended well."""
    first, second = (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (2, 3))
    at = lambda minute: dt.datetime(2026, 3, 1, 10, minute, tzinfo=dt.timezone.utc)
    rows = [
        (1, at(1), "COMPLETED", first),
        (2, at(2), "FAILED", first),
        (2, at(2), "FAILED", second),
        (2, at(2), "FAILED", second),
        (3, at(3), "NO_DATA_FOUND", first),
        (4, at(4), "IN_PROGRESS", first),
        (4, at(4), "COMPLETED", second),
        (5, at(5), "ABORTED", first),
    ]
    sessions = [(i, t, "GATE", status, 7, None, None, 9, export) for i, t, status, export in rows]
    links = spark.createDataFrame([(9, 70), (9, 70)], "shipment_id long, containertransaction_id long")
    (row,) = session_outcome_streaks(spark.createDataFrame(sessions, SESSION_SCHEMA), links).collect()
    assert (row.transaction_id, row.poll_count, row.successful_poll_count) == (70, 5, 2)
    assert (row.longest_streak, row.current_streak) == (2, 1)
