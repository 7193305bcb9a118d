"""Rules of refresh schedules: pending flag, punctuality, refresh rate and delay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollfacts.functions.time import seconds_between

# Schedule status that ends pending refreshes; compared exactly, so
# 'TERMINATED' and 'paused' do not end them.
TERMINATED = "terminated"

EARLY, IN_SCOPE, LATE = "early", "in_scope", "late"


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def refresh_pending(
    next_refresh_at: str | Column = "next_refresh_at",
    last_refresh_at: str | Column = "last_refresh_at",
    status: str | Column = "status",
) -> Column:
    """Three-valued AND: a next refresh is set, later than the last one, and the schedule not terminated.

    A NULL status makes an otherwise true flag NULL; the flag is never coalesced.
    """
    nxt, last = _c(next_refresh_at), _c(last_refresh_at)
    return (
        nxt.isNotNull()
        & (last.isNull() | (nxt > last))
        & (_c(status) != F.lit(TERMINATED))
    )


def lifetime_end(
    terminated_at: str | Column = "terminated_at", export_ts: str | Column = "_export_timestamp"
) -> Column:
    """A schedule is live until it was terminated, else until the export that delivered it."""
    return F.coalesce(_c(terminated_at), _c(export_ts))


def punctuality(session_ts: Column, created_at: Column, end: Column) -> Column:
    """'early' before the schedule began, 'late' after it ended, 'in_scope' within (inclusive)."""
    return (
        F.when(session_ts < created_at, F.lit(EARLY))
        .when(session_ts > end, F.lit(LATE))
        .when(session_ts.between(created_at, end), F.lit(IN_SCOPE))
    )


def refresh_rate(in_scope_count: str | Column, interval_seconds: str | Column) -> Column:
    """In-scope sessions per second of the in-scope span; NULL for a zero or missing span or count."""
    n, iv = _c(in_scope_count), _c(interval_seconds)
    return F.when(
        (F.coalesce(iv, F.lit(0)) != 0) & (n != 0), n.cast("double") / iv.cast("double")
    )


def refresh_delay(
    pending: str | Column = "is_refresh_pending",
    next_refresh_at: str | Column = "next_refresh_at",
    first_after: str | Column = "first_session_after_next_refresh_created_at",
    export_ts: str | Column = "_export_timestamp",
) -> Column:
    """Seconds from the due time to the first poll at or after it, or to the export if still awaited.

    NULL when the flag is FALSE (a NULL flag still gives a delay) or when the
    refresh is not yet due at export time.
    """
    nxt, first, export = _c(next_refresh_at), _c(first_after), _c(export_ts)
    return (
        F.when(_c(pending) == F.lit(False), F.lit(None).cast("long"))
        .when(first.isNotNull(), seconds_between(nxt, first))
        .when(export >= nxt, seconds_between(nxt, export))
    )
