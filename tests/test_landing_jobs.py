"""Landing and sink jobs end to end: what they land equals what the rules say."""

import datetime as dt
import json
from collections import Counter

from tests.brute import pairs, record, rows, strict_json, strict_text
from tidewater.plans import audit, landing
from tidewater.session import table_path
from tidewater.sources.topics import MESSAGE_SCHEMA, stream_archive
from tidewater.streaming import landing as stream_landing
from tidewater.streaming.runner import FailOnce


def _msgs(sf):
    return rows(table_path(sf, "beacon_messages"))


def _decoded(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def test_json_encode_round_trips(spark, sf):
    progress = {(r["query_name"], r["run_id"], r["batch_id"]): r for r in rows(table_path(sf, "batch_progress"))}
    for r in audit.json_encode(spark, sf).collect():
        body = json.loads(r.message, object_pairs_hook=lambda p: p)
        assert [k for k, _ in body] == ["query_name", "run_id", "batch_id", "trigger_at",
                                        "num_input_rows", "duration_ms"]
        src = progress[(r.query_name, r.run_id, r.batch_id)]
        values = dict(body)
        when = src["trigger_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert values["trigger_at"] == when
        assert all(values[k] == src[k] for k in ["query_name", "run_id", "batch_id", "num_input_rows",
                                                 "duration_ms"])
        assert " " not in r.message.replace(src["query_name"], "").replace(src["run_id"], "")


def test_decoded_text_jobs(spark, sf):
    msgs = _msgs(sf)
    every = Counter((m["topic"], m["partition"], m["offset"], _decoded(m["value"])) for m in msgs)
    for job in (landing.table_sink, landing.stream_to_table):
        got = Counter((r.topic, r.partition, r.offset, r.value) for r in job(spark, sf).collect())
        assert got == every, job.__name__
    raw = Counter(_decoded(m["value"]) for m in msgs if m["topic"] == "beacon-raw")
    assert Counter(r.value for r in landing.land_raw_table(spark, sf).collect()) == raw
    present = Counter(v for v in raw.elements() if v is not None)
    assert Counter(r.value for r in landing.land_text_with_metrics(spark, sf).collect()) == present
    lines = Counter(line for v in present.elements() for line in v.split("\n"))
    assert Counter(r.value for r in landing.text_sink(spark, sf).collect()) == lines


def test_objects(spark, sf):
    msgs = _msgs(sf)
    expected = Counter((m["timestamp"].astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M"), _decoded(m["value"]))
                       for m in msgs if m["topic"] == "beacon-v2" and m["value"] is not None)
    assert Counter((r.folder, r.body) for r in landing.object_sink(spark, sf).collect()) == expected
    labelled = {(r.topic, r.partition, r.offset): r for r in landing.land_time_labelled_objects(spark, sf).collect()}
    valid = {(m["topic"], m["partition"], m["offset"]): m for m in msgs if strict_json(strict_text(m["value"]))[0]}
    assert labelled.keys() == valid.keys()
    for pos, r in labelled.items():
        m = valid[pos]
        seconds = int(m["timestamp"].timestamp() // 1)
        assert r.label == seconds and r.object_name == f"beacon_{seconds}.txt"
        original = strict_text(m["value"])
        if original.strip(" \t\r\n")[:1] in "[{":
            assert pairs(r.body) == pairs(original)
        else:
            assert r.body == original.strip(" \t\r\n")


def test_a_replay_replaces_its_objects(spark, tmp_path):
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(b'{"n": %d}' % n), "t", 0, n, at, 0) for n in range(3)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/in")
    stream_landing.land_objects(stream_archive(spark, f"{tmp_path}/in"), f"{tmp_path}/objects", f"{tmp_path}/log", f"{tmp_path}/rejects",
                                f"{tmp_path}/checkpoint", drill=FailOnce(after_batch=0))
    stored = [f.read_bytes() for f in (tmp_path / "objects").rglob("*.txt") if f.is_file()]
    assert sorted(stored) == [b'{"n":%d}' % n for n in range(3)]


def test_csv_jobs(spark, sf):
    msgs = _msgs(sf)
    raw = [m for m in msgs if m["topic"] == "beacon-raw"]
    recs = [(m, record(m["value"])) for m in sorted(raw, key=lambda m: (m["partition"], m["offset"]))]
    recs = [(m, r) for m, r in recs if r is not None]
    header = list(dict.fromkeys(k for k, _ in pairs(strict_text(recs[0][0]["value"]))))
    fits = {(m["partition"], m["offset"]) for m, r in recs if set(r) <= set(header)}
    got = {(r.partition, r.offset) for r in landing.land_topic_csv(spark, sf).collect()}
    assert got == fits
    parsed = {(r.topic, r.partition, r.offset): r for r in landing.csv_sink(spark, sf).collect()}
    for m in msgs:
        rec = record(m["value"])
        pos = (m["topic"], m["partition"], m["offset"])
        assert (rec is not None) == (pos in parsed)
        if rec is not None:
            site = rec.get("site") if isinstance(rec.get("site"), str) else None
            assert parsed[pos].site == site


def test_arrow_export_job(spark, sf):
    got = Counter((r.topic, r.partition, r.offset, r.batch_no, r.value) for r in landing.arrow_export(spark, sf).collect())
    present = sorted((m for m in _msgs(sf) if m["value"] is not None),
                     key=lambda m: (m["topic"], m["partition"], m["offset"]))
    expected, counters = Counter(), Counter()
    for m in present:
        n = counters[(m["topic"], m["partition"])]
        counters[(m["topic"], m["partition"])] += 1
        expected[(m["topic"], m["partition"], m["offset"], n // 5000, _decoded(m["value"]))] += 1
    assert got == expected
