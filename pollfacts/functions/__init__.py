"""Column expressions shared by the jobs: key resolution, time arithmetic and schedule rules."""

from pollfacts.functions.keys import (
    COMPLETED,
    FAILED_STATUSES,
    IN_PROGRESS,
    NO_DATA_FOUND,
    SOURCE_SCOPES,
    USABLE_STATUSES,
    entity_id,
    entity_type,
    event_scope,
    event_target_id,
    is_completed,
    target_id,
    target_type,
)
from pollfacts.functions.time import (
    hours_between,
    lookback_cutoff,
    micros,
    seconds_between,
    utc_day,
)

__all__ = [
    "COMPLETED",
    "FAILED_STATUSES",
    "IN_PROGRESS",
    "NO_DATA_FOUND",
    "SOURCE_SCOPES",
    "USABLE_STATUSES",
    "entity_id",
    "entity_type",
    "event_scope",
    "event_target_id",
    "hours_between",
    "is_completed",
    "lookback_cutoff",
    "micros",
    "seconds_between",
    "target_id",
    "target_type",
    "utc_day",
]
