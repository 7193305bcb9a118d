"""The schema check: a source missing a required column stops the daily build before any write."""

from __future__ import annotations

import os
import tempfile

import pytest

from pollfacts.plans.build import daily_fact_build
from pollfacts.sources.schemas import SourceSchemaError, source_schema_check

SOURCES = (
    "polling_sessions",
    "shipment_transactions",
    "container_events",
    "transaction_refresh_schedules",
    "shipment_refresh_schedules",
)


def test_all_required_columns_present_and_usable(spark, sf0001):
    rows = source_schema_check(spark, sf0001).collect()
    assert len(rows) == 42
    assert all(r["present"] and r["usable"] for r in rows)


def test_missing_column_stops_before_any_write(spark, sf0001):
    staged = tempfile.mkdtemp(prefix="pollfacts-schema-")
    for name in SOURCES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "polling_sessions":
            df = df.drop("context")
        df.write.parquet(f"{staged}/{name}")
    report = {(r["table_name"], r["column_name"]): r for r in source_schema_check(spark, staged).collect()}
    assert report[("polling_sessions", "context")]["present"] is False
    assert report[("polling_sessions", "context")]["data_type"] is None
    out = os.path.join(tempfile.mkdtemp(prefix="pollfacts-out-"), "facts")
    with pytest.raises(SourceSchemaError):
        daily_fact_build(spark, staged, out)
    assert not os.path.exists(out)
