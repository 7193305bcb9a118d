"""Session and schedule reports against plain Python loops over small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from pollfacts.plans import  sessions
from pollfacts.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0001", "odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def first_known(*named):
    """The first pair with an id; the last name without an id when there is none."""
    return next((pair for pair in named if pair[1] is not None), named[-1])


def polls(spark, source_dir):
    """Every session row with its entity and its target, each a pair of type and id."""
    for s in read_table(spark, source_dir, "polling_sessions").collect():
        entity = first_known(("transaction", s.transaction_id), ("shipment", s.shipment_id))
        yield s, entity, first_known(("terminal", s.terminal_id), ("shipping_line", s.shipping_line_id))


def groups(spark, source_dir):
    found = defaultdict(list)
    for s, (entity_type, entity_id), (target_type, target_id) in polls(spark, source_dir):
        found[entity_id, entity_type, target_id, target_type, s.context].append(s)
    return found


def test_normalized_sessions(spark, source_dir):
    expected = []
    for s, entity, target in polls(spark, source_dir):
        success = (s.id, s.created_at) if s.status == "COMPLETED" else (None, None)
        expected.append((s.id, s.created_at, s.context, s.status, *target, *entity, *success, s._export_timestamp))
    assert ordered(sessions.build_normalized_sessions(spark, source_dir).collect()) == ordered(expected)
