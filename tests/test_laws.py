"""Invariants of the jobs on the sf0.01 tables: keys, counts, bounds, approximations and idempotence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pollfacts.plans import quality, timeliness, upsert
from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import EVENTS, LINKS, SESSIONS, read_table


def _same(a, b):
    from helpers import rows

    assert rows(a.toPandas()) == rows(b.select(*a.columns).toPandas())


def _count_distinct_key(df, keys):
    return df.select(*[F.struct(*keys)]).distinct().count()


def test_event_jobs_keep_every_event_row(spark, sf001):
    n = read_table(spark, sf001, EVENTS).count()
    assert timeliness.build_event_timeliness(spark, sf001).count() == n
    assert timeliness.build_event_facts(spark, sf001).count() == n
    backfill = timeliness.build_event_facts_monthly_backfill(spark, sf001)
    per_date = backfill.groupBy("as_of").count().collect()
    assert len(per_date) == 12 and all(r["count"] == n for r in per_date)


def test_backfill_matches_event_facts_for_one_date(spark, sf001):
    import datetime as dt

    events, sessions, links = (read_table(spark, sf001, t) for t in (EVENTS, SESSIONS, LINKS))
    day = dt.date(2026, 3, 1)
    facts = timeliness.event_facts(events, sessions, links, as_of=day).select(
        "id", *timeliness.BOUNDARY_COLUMNS
    )
    back = timeliness.event_facts_backfill(events, sessions, links, [day]).drop("as_of")
    _same(facts, back)


def _rel_ok(approx, exact):
    if exact == 0:
        return approx == 0
    return abs(approx - exact) <= 0.05 * exact


def test_latest_session_state_is_idempotent(spark, sf001):
    state = quality.build_latest_session_state(spark, sf001)
    n_ids = read_table(spark, sf001, SESSIONS).select("id").distinct().count()
    assert state.count() == n_ids
    again = quality.latest_session_state(state)
    _same(state, again)


def test_event_timeliness_merge_matches_rebuild(spark, sf001):
    events, sessions, links = (read_table(spark, sf001, t) for t in (EVENTS, SESSIONS, LINKS))
    merged = upsert.event_timeliness_upsert(spark, events, sessions, links, scratch_path(spark, "test-events"))
    rebuilt = timeliness.event_timeliness(events, sessions, links).dropDuplicates(["id"])
    _same(merged, rebuilt)
    assert merged.count() == events.select("id").distinct().count()


@pytest.mark.parametrize("rows_per_split", [3])
def test_polling_gaps_split_matches_unsplit(spark, sf001, rows_per_split):
    sessions, links = read_table(spark, sf001, SESSIONS), read_table(spark, sf001, LINKS)
    plain = quality.polling_gaps(sessions, links)
    split = quality.polling_gaps(sessions, links, rows_per_split=rows_per_split)
    _same(plain, split)


def test_candidate_counts_split_matches_unsplit(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in (EVENTS, SESSIONS, LINKS)]
    _same(timeliness.event_candidate_counts(*tables), timeliness.event_candidate_counts(*tables, rows_per_split=5))


def test_event_candidate_counts_against_brute_force(spark, sf001):
    from helpers import duck
    from helpers import assert_same_rows

    ours = timeliness.build_event_candidate_counts(spark, sf001).toPandas()
    ref = duck(sf001).execute(
        """
        WITH c AS (
          SELECT s.id AS sid, s.created_at AS st, s.status, s.context AS ctx,
                 COALESCE(s.terminal_id, s.shipping_line_id) AS target, s.transaction_id AS tx
          FROM polling_sessions s WHERE s.transaction_id IS NOT NULL AND s.status IN ('COMPLETED','NO_DATA_FOUND')
          UNION ALL
          SELECT s.id, s.created_at, s.status, s.context, COALESCE(s.terminal_id, s.shipping_line_id),
                 l.containertransaction_id
          FROM polling_sessions s LEFT JOIN shipment_transactions l ON l.shipment_id = s.shipment_id
          WHERE s.transaction_id IS NULL AND s.status IN ('COMPLETED','NO_DATA_FOUND')),
        e AS (SELECT DISTINCT ON (id) id, created_at, transaction_id,
                CASE WHEN source = 'shipping line' THEN 'SSL' WHEN source IN ('individual gate','bulk gate') THEN 'GATE'
                     WHEN source = 'pickup' THEN 'PICKUP' END AS scope,
                CASE WHEN source = 'shipping line' THEN shipping_line_id ELSE terminal_id END AS target
              FROM container_events)
        SELECT e.id AS event_id, COUNT(c.sid) AS candidate_count,
               COUNT(CASE WHEN c.status = 'COMPLETED' THEN 1 END) AS completed_candidate_count,
               COUNT(DISTINCT c.sid) AS distinct_candidate_sessions
        FROM e LEFT JOIN c ON c.tx = e.transaction_id AND c.target = e.target AND c.ctx = e.scope
                           AND c.st <= e.created_at
        GROUP BY e.id
        """
    ).df()
    assert_same_rows(ours, ref)


def test_outcome_streaks_split_matches_unsplit(spark, sf001):
    sessions, links = read_table(spark, sf001, SESSIONS), read_table(spark, sf001, LINKS)
    plain = quality.session_outcome_streaks(sessions, links)
    split = quality.session_outcome_streaks(sessions, links, rows_per_split=4)
    _same(plain, split)


def test_detection_latency_exact_parts_and_quantile_ranks(spark, sf001):
    from helpers import duck

    ours = {
        (r["channel"], r["target_id"]): r
        for r in timeliness.build_detection_latency_by_target(spark, sf001).collect()
    }
    lags = duck(sf001).execute(
        f"""
        SELECT CASE WHEN source = 'shipping line' THEN 'SSL' WHEN source IN ('individual gate', 'bulk gate') THEN 'GATE'
                    WHEN source = 'pickup' THEN 'PICKUP' END AS channel,
               CASE WHEN source = 'shipping line' THEN shipping_line_id ELSE terminal_id END AS target_id,
               list(CAST(TRUNC((epoch_us(origin_session_created_at) - epoch_us(occurred_at)) / 1000000.0) AS BIGINT)
                    ORDER BY 1) AS lags
        FROM ({timeliness.EVENT_TIMELINESS_SQL})
        WHERE origin_session_created_at IS NOT NULL AND occurred_at IS NOT NULL
        GROUP BY ALL
        """
    ).df()
    assert len(lags) == len(ours)
    for g in lags.itertuples():
        values = sorted(int(v) for v in g.lags)
        row = ours[(g.channel, int(g.target_id))]
        n = len(values)
        assert row["credited_event_count"] == n
        assert row["negative_lag_count"] == sum(v < 0 for v in values)
        assert row["max_lag_seconds"] == values[-1]
        assert row["mean_lag_seconds"] == pytest.approx(sum(values) / n)
        for col, p in (("p50_lag_seconds", 0.5), ("p90_lag_seconds", 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= math.ceil(0.01 * n)


def test_detection_lag_quantile_ranks(spark, sf001):
    windows = timeliness.event_detection_windows(timeliness.build_event_timeliness(spark, sf001))
    q = {r["source"]: r for r in timeliness.detection_lag_quantiles(windows).collect()}
    groups = windows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("recording_lag_seconds")).alias("lag"),
        F.sort_array(F.collect_list("detection_window_seconds")).alias("win"),
    )
    for g in groups.collect():
        row = q[g["source"]]
        assert row["row_count"] == g["n"]
        for values, cols in (
            (g["lag"], (("p50_recording_lag", 0.5), ("p90_recording_lag", 0.9), ("p99_recording_lag", 0.99))),
            (g["win"], (("p50_detection_window", 0.5), ("p90_detection_window", 0.9))),
        ):
            n = len(values)
            for col, p in cols:
                if n == 0:
                    assert row[col] is None
                    continue
                ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
                assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= math.ceil(0.01 * n), col


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_session_state_picks_the_current_version(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    sessions = read_table(spark, source_dir, SESSIONS)
    state = quality.build_latest_session_state(spark, source_dir)
    final = F.coalesce(F.col("status") != F.lit("IN_PROGRESS"), F.lit(True))
    best = sessions.groupBy("id").agg(
        F.max("_export_timestamp").alias("_e"),
        F.max(F.struct(F.col("_export_timestamp"), final.cast("int"))).alias("_best"),
    )
    joined = state.join(best, "id")
    bad = joined.where(
        (F.col("_export_timestamp") != F.col("_e"))
        | (final.cast("int") != F.col("_best")["col2"])
    ).count()
    assert bad == 0
    # The chosen row is one of the id's input rows.
    assert state.subtract(sessions.select(*state.columns)).count() == 0
    assert state.count() == sessions.select("id").distinct().count()


def test_shared_hot_key_table_gives_the_same_rows(spark, sf001):
    events, sessions, links = (read_table(spark, sf001, t) for t in (EVENTS, SESSIONS, LINKS))
    hot = timeliness.candidate_hot_keys(
        timeliness.usable_candidates(sessions, links), rows_per_split=5
    )
    assert hot is not None and hot.count() > 10
    kw = {"rows_per_split": 5, "hot": hot}
    _same(timeliness.event_timeliness(events, sessions, links), timeliness.event_timeliness(events, sessions, links, **kw))
    _same(
        timeliness.event_facts(events, sessions, links, as_of="2027-01-01"),
        timeliness.event_facts(events, sessions, links, as_of="2027-01-01", **kw),
    )
