"""Approximate summaries stay inside their stated error bounds; exact ones match."""

from collections import Counter, defaultdict

from tests.brute import record, rows
from tidewater.plans import audit
from tidewater.session import table_path


def _msgs(sf):
    return rows(table_path(sf, "beacon_messages"))


def test_hourly_devices_within_bounds(spark, sf):
    got = {(r.topic, r.hour): (r.messages, r.approx_devices) for r in audit.approx_hourly_devices(spark, sf).collect()}
    keys, counts = defaultdict(set), Counter()
    for r in _msgs(sf):
        if r["key"] is not None:
            hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            keys[(r["topic"], hour)].add(bytes(r["key"]))
            counts[(r["topic"], hour)] += 1
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    errors = []
    for k, (_, approx) in got.items():
        exact = len(keys[k])
        if exact < 100:
            assert abs(approx - exact) <= 1
        errors.append(abs(approx - exact) / exact)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, returned, q, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(v < returned for v in values)
    hi = sum(v <= returned for v in values)
    return returned in values and lo - tol * n <= q * n <= hi + tol * n


def test_size_quantiles_ranks(spark, sf):
    sizes = defaultdict(list)
    for r in _msgs(sf):
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in audit.approx_size_quantiles(spark, sf).collect():
        s = sizes[r.topic]
        assert r.messages == len(s) and r.max_bytes == max(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(s, v, q, 0.01)


def test_heavy_keys(spark, sf):
    got = {(r.topic, r.key): r.approx_messages for r in audit.approx_heavy_devices(spark, sf).collect()}
    counts, totals = Counter(), Counter()
    for r in _msgs(sf):
        if r["key"] is not None:
            counts[(r["topic"], bytes(r["key"]).decode("utf-8", "replace"))] += 1
            totals[r["topic"]] += 1
    for (topic, key), n in counts.items():
        share = n / totals[topic]
        if share >= 0.01:
            assert abs(got[(topic, key)] - n) <= 0.005 * totals[topic]
        if share < 0.005:
            assert (topic, key) not in got


def test_event_lag_quantiles_ranks(spark, sf):
    import datetime as dt
    import re
    lags = defaultdict(list)
    for r in _msgs(sf):
        rec = record(r["value"])
        if rec is None:
            continue
        ts = rec.get("ts")
        if isinstance(ts, int) and not isinstance(ts, bool):
            et = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ts)
        elif isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", ts):
            et = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        else:
            continue
        lags[r["topic"]].append(round((r["timestamp"] - et).total_seconds(), 6))
    for r in audit.approx_event_lag_quantiles(spark, sf).collect():
        assert r.records == len(lags[r.topic])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(lags[r.topic], round(v, 6), q, 0.005)


def test_forecast_covers_next_day(spark, sf):
    got = audit.ingest_volume_forecast(spark, sf).collect()
    per_topic = Counter(r.topic for r in got)
    assert set(per_topic.values()) == {24}
    assert all(r.forecast_messages >= 0 for r in got)
