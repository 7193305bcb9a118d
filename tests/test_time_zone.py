"""Results do not depend on the session time zone: days are UTC days and differences are elapsed time."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollfacts.plans import  timeliness


def _instants(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize(
    "build",
    [
        timeliness.build_event_facts,
        timeliness.build_lookback_events,
    ],
)
def test_same_results_in_another_session_time_zone(spark, sf0001, build):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(build(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = _instants(build(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
