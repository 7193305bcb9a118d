"""Reports against plain Python loops over small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pollfacts.plans import (
    backlog,
    planning,
    quality,
    quarantine,
    sessions,
    timeline,
    timeliness,
)
from pollfacts.sources.tables import read_table

DAY = dt.timedelta(days=1)
SCOPES = {"shipping line": "SSL", "individual gate": "GATE", "bulk gate": "GATE", "pickup": "PICKUP"}


@pytest.fixture(params=["sf0001", "odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def table(spark, source_dir, name):
    return read_table(spark, source_dir, name).collect()


def event_target(event):
    return event.shipping_line_id if event.source == "shipping line" else event.terminal_id


def upper(text):
    return None if text is None else text.upper()


def test_transaction_timeline(spark, source_dir):
    links = defaultdict(list)
    for link in table(spark, source_dir, "shipment_transactions"):
        links[link.shipment_id].append(link.containertransaction_id)
    entries = set()
    for s in sessions.build_transaction_sessions(spark, source_dir).collect():
        entries.add((s.transaction_id, s.created_at, "poll", s.id, upper(s.context), s.target_id, s.status))
    for e in table(spark, source_dir, "container_events"):
        entries.add((e.transaction_id, e.created_at, "event", e.id, SCOPES.get(e.source), event_target(e), e.event_code))
    for kind in ("transaction", "shipment"):
        for s in table(spark, source_dir, f"{kind}_refresh_schedules"):
            for tx in [s.transaction_id] if kind == "transaction" else links[s.shipment_id]:
                target = (s.id, upper(s.target_type), s.target_id)
                entries.add((tx, s.created_at, f"{kind}_schedule_created", *target, s.search_type))
                if s.terminated_at:
                    entries.add((tx, s.terminated_at, f"{kind}_schedule_ended", *target, s.termination_code))
    entries = sorted((e for e in entries if e[0] is not None), key=lambda e: [(v is not None, v) for v in e])
    places, expected = Counter(), []
    for tx, *rest in entries:
        places[tx] += 1
        expected.append((tx, places[tx], *rest))
    found = timeline.build_transaction_timeline(spark, source_dir).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_milestone_first_channel(spark, source_dir):
    reports = defaultdict(dict)
    for e in table(spark, source_dir, "container_events"):
        if e.source in SCOPES and e.transaction_id is not None:
            told = reports[e.transaction_id, e.event_code]
            channel = SCOPES[e.source]
            told[channel] = min(told.get(channel, e.created_at), e.created_at)
    expected = defaultdict(lambda: [0, 0, 0, []])
    for (_, code), told in reports.items():
        for channel, t in told.items():
            row = expected[code, channel]
            row[0] += 1
            if len(told) == 1:
                row[1] += 1
            else:
                row[2] += t == min(told.values())
                row[3].append((t - min(told.values())).total_seconds())
    found = timeline.build_milestone_first_channel(spark, source_dir).collect()
    assert len(found) == len(expected)
    for code, channel, *counts, lag in found:
        lags = expected[code, channel][3]
        assert counts == expected[code, channel][:3]
        assert lag == (pytest.approx(sum(lags) / len(lags)) if lags else None)


def test_schedule_delay_history(spark, source_dir):
    states = defaultdict(list)
    for kind in ("transaction", "shipment"):
        for row in table(spark, source_dir, f"{kind}_refresh_schedule_history"):
            states[kind, row.schedule_id].append(row)
    exports = [row._export_timestamp for rows in states.values() for row in rows]
    day, expected = min(exports).date(), {}
    while day <= max(exports).date():
        end = dt.datetime.combine(day, dt.time()) + DAY
        for kind in ("transaction", "shipment"):
            counts = [0, 0, 0]
            for (k, _), rows in states.items():
                known = [r for r in rows if r._export_timestamp < end] if k == kind else []
                if known:
                    s = max(known, key=lambda r: (r._export_timestamp, r.id))
                    next_at, last_at = s.next_refresh_at, s.last_refresh_at
                    pending = next_at and (not last_at or last_at < next_at) and s.status not in (None, "terminated")
                    counts = [counts[0] + 1, counts[1] + bool(pending), counts[2] + bool(pending and end - next_at > DAY)]
            expected[day, kind] = counts
        day += DAY
    found = backlog.build_schedule_delay_history(spark, source_dir).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: list(r)[2:] for r in found} == expected


def broken_rules(name, r):
    """The rules that a row breaks, in plain words of the sources."""
    if name == "container_events":
        found = {"no_entity": r.transaction_id is None, "unknown_source": r.source not in SCOPES, "no_target": event_target(r) is None}
    else:
        polls = name == "polling_sessions"
        channel = r.context if polls else r.target_type
        found = {
            "no_target": r.terminal_id is None and r.shipping_line_id is None if polls else r.target_id is None,
            "no_entity": all(r[c] is None for c in ("transaction_id", "shipment_id") if c in r),
            "unknown_channel": upper(channel) not in ("SSL", "GATE", "PICKUP"),
            "after_export": r.created_at > r._export_timestamp,
        }
        if polls:
            found["unknown_status"] = r.status not in ("COMPLETED", "NO_DATA_FOUND", "FAILED", "ABORTED", "IN_PROGRESS")
    return {rule for rule, broken in found.items() if broken}


def test_source_row_quarantine(spark, source_dir, tmp_path):
    out = str(tmp_path / "split")
    report = {(r.table_name, r.rule): (r.row_count, r.broken_count) for r in quarantine.quarantine_sources(spark, source_dir, out).collect()}
    assert len(report) == 20
    for name in {name for name, _ in report}:
        rows = table(spark, source_dir, name)
        clean = table(spark, f"{out}/clean", name)
        aside = table(spark, f"{out}/quarantine", name)
        assert Counter(clean) == Counter(r for r in rows if not broken_rules(name, r))
        assert Counter(r[:-1] for r in aside) == Counter(tuple(r) for r in rows if broken_rules(name, r))
        assert all(set(r.broken_rules) == broken_rules(name, r) for r in aside)
        counts = Counter(rule for r in aside for rule in (*r.broken_rules, "any"))
        assert all(report[name, rule] == (len(rows), counts[rule]) for table_name, rule in report if table_name == name)
    # The clean folder serves as a source folder.
    assert sessions.build_transaction_sessions(spark, f"{out}/clean").count() > 0


USABLE = ("COMPLETED", "NO_DATA_FOUND")


def found_events(spark, source_dir):
    """``(transaction, target, channel) -> {event id: time of the poll that found it}``."""
    found = defaultdict(dict)
    for e in timeliness.build_event_timeliness(spark, source_dir).collect():
        if e.origin_session_id is not None:
            found[e.transaction_id, event_target(e), SCOPES[e.source]][e.id] = e.origin_session_created_at
    return found


@pytest.mark.parametrize("rows_per_split", [1_000_000, 5])
def test_polling_interval_simulation(spark, source_dir, rows_per_split):
    polls = defaultdict(set)
    for s in sessions.build_transaction_sessions(spark, source_dir).collect():
        if s.status in USABLE and s.context in SCOPES.values() and None not in (s.transaction_id, s.target_id):
            polls[s.transaction_id, s.target_id, s.context].add(s.created_at)
    events = found_events(spark, source_dir)
    expected = defaultdict(lambda: [0, 0, 0, 0, []])
    for hours in (1, 2, 4, 8, 12, 24):
        for key, times in polls.items():
            kept = []
            for t in sorted(times):
                if not kept or t - kept[-1] >= dt.timedelta(hours=hours):
                    kept.append(t)
            row = expected[hours, key[2]]
            row[0] += len(times)
            row[1] += len(kept)
            for origin in events[key].values():
                finder = min((t for t in kept if t >= origin), default=None)
                row[2] += 1
                row[3] += finder is None
                if finder:
                    row[4].append((finder - origin) // dt.timedelta(seconds=1))
    expanded, credited = planning._expanded_once(spark, source_dir)
    found = planning.polling_interval_simulation(expanded, credited, rows_per_split=rows_per_split).collect()
    assert len(found) == len(expected)
    for hours, channel, *counts, mean, longest in found:
        *plain, delays = expected[hours, channel]
        assert counts == plain
        assert (mean, longest) == ((pytest.approx(sum(delays) / len(delays)), max(delays)) if delays else (None, None))


def test_refresh_interval_plan(spark, source_dir):
    events = Counter()
    for (_, target, channel), found in found_events(spark, source_dir).items():
        events[target, channel] += len(found)
    polled, gaps = defaultdict(float), Counter()
    for g in quality.build_polling_gaps(spark, source_dir).collect():
        if g.poll_count > 1:
            polled[g.target_id, g.context] += (g.last_poll_at - g.first_poll_at).total_seconds()
            gaps[g.target_id, g.context] += g.poll_count - 1
    rows = planning.build_refresh_interval_plan(spark, source_dir).collect()
    assert {r[:2]: r[2:5] for r in rows} == {k: (n, events[k], pytest.approx(polled[k] / n)) for k, n in gaps.items()}
    busy = [r for r in rows if r.event_count]
    assert all(r.planned_interval_seconds == r.current_interval_seconds for r in rows if not r.event_count)
    assert sum(polled[r[:2]] / r.planned_interval_seconds for r in busy) == pytest.approx(sum(r.gap_count for r in busy))
    # At the least total wait, one more poll would save the same everywhere.
    saved = [r.event_count * r.planned_interval_seconds**2 / polled[r[:2]] for r in busy]
    assert saved == pytest.approx([saved[0]] * len(busy))
