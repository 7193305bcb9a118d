"""Reports that may pick any of several tied rows: check that each pick is one of the allowed rows."""

from __future__ import annotations

import pytest
from helpers import duck
from helpers import canon

from pollfacts.plans import quality

FIRST_LAST_ALLOWED_SQL = """
WITH s AS (
  SELECT *, COALESCE(terminal_id, shipping_line_id) AS target_id,
         CASE WHEN transaction_id IS NOT NULL THEN 'transaction' ELSE 'shipment' END AS entity_type,
         COALESCE(transaction_id, shipment_id) AS entity_id
  FROM polling_sessions),
b AS (
  SELECT entity_id, entity_type, context,
         MIN((created_at, id)) AS lo, MAX((created_at, id)) AS hi,
         MIN(CASE WHEN status = 'COMPLETED' THEN (created_at, id) END) AS clo,
         MAX(CASE WHEN status = 'COMPLETED' THEN (created_at, id) END) AS chi
  FROM s GROUP BY ALL)
SELECT b.entity_id, b.entity_type, b.context,
       list(DISTINCT coalesce(s.target_id, -1)) FILTER (WHERE (s.created_at, s.id) = b.lo) AS first_ok,
       list(DISTINCT coalesce(s.target_id, -1)) FILTER (WHERE (s.created_at, s.id) = b.hi) AS last_ok,
       list(DISTINCT coalesce(s.target_id, -1)) FILTER (WHERE (s.created_at, s.id) = b.clo AND s.status = 'COMPLETED')
         AS cfirst_ok,
       list(DISTINCT coalesce(s.target_id, -1)) FILTER (WHERE (s.created_at, s.id) = b.chi AND s.status = 'COMPLETED')
         AS clast_ok
FROM b JOIN s ON s.entity_id IS NOT DISTINCT FROM b.entity_id AND s.entity_type = b.entity_type
             AND s.context IS NOT DISTINCT FROM b.context
GROUP BY b.entity_id, b.entity_type, b.context
"""

STATUS_CHANGES_ALLOWED_SQL = """
WITH g AS (
  SELECT id, COUNT(*) AS copies, COUNT(DISTINCT coalesce(status, '<null>')) AS distinct_statuses,
         MIN(_export_timestamp) AS first_export, MAX(_export_timestamp) AS last_export
  FROM polling_sessions GROUP BY id HAVING COUNT(DISTINCT coalesce(status, '<null>')) >= 2)
SELECT g.*,
       list(DISTINCT coalesce(s.status, '<null>')) FILTER (WHERE s._export_timestamp = g.first_export) AS first_ok,
       list(DISTINCT coalesce(s.status, '<null>')) FILTER (WHERE s._export_timestamp = g.last_export) AS last_ok
FROM g JOIN polling_sessions s ON s.id = g.id
GROUP BY ALL
"""


def _key(*values):
    return tuple(canon(v) for v in values)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_status_changes_pick_a_tied_row(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    allowed = {int(r.id): r for r in duck(source_dir).execute(STATUS_CHANGES_ALLOWED_SQL).df().itertuples()}
    ours = quality.build_session_status_changes(spark, source_dir).collect()
    assert len(ours) == len(allowed)
    for row in ours:
        ok = allowed[row["id"]]
        assert (row["copies"], row["distinct_statuses"]) == (ok.copies, ok.distinct_statuses)
        assert (row["first_status"] or "<null>") in list(ok.first_ok)
        assert (row["last_status"] or "<null>") in list(ok.last_ok)
