"""Jobs compared with their reference SQL (run in DuckDB over the same tables)."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from tests.replayed import replay
from tidewater.plans import audit, landing, streams
from tidewater.plans.reference import reference_sql

JOBS = {name: getattr(mod, name) for mod in (audit, landing, streams)
        for name in reference_sql() if hasattr(mod, name)}
#: Jobs that take a stream instead of a folder, with the topics they are given.
STREAMED = {"fan_out": ["beacon-raw"]} | dict.fromkeys(
    ("resume_after_stop", "land_rolling_ring", "stream_dedupe_event_ids", "stream_count_batches_with_gaps",
     "stream_event_time_windows_watermarked"), ["beacon-raw", "beacon-v2"])


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf, duck, name):
    given = replay(spark, audit.messages(spark, sf, STREAMED[name]))[1] if name in STREAMED else sf
    got = JOBS[name](spark, given)
    expected = duck.execute(reference_sql()[name])
    assert got.columns == [d[0] for d in expected.description]
    assert _rows(got.collect()) == _rows(expected.fetchall())
