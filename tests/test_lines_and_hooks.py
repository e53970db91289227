"""Export-line jobs and user-code hooks, checked against plain Python."""

from collections import Counter

from tests.brute import pairs, rows, strict_json
from tidewater.plans import audit, landing, streams
from tidewater.session import table_path
from tidewater.sources.tables import load


def _lines(sf):
    return rows(table_path(sf, "beacon_lines"))


def _drop_cr(text):
    return text[:-1] if text.endswith("\r") else text


def test_publish_json_lines(spark, sf):
    got = {(r.file_name, r.line_no): r.message for r in landing.publish_json_lines(spark, load(spark, sf, "beacon_lines")).collect()}
    expected = {}
    for r in _lines(sf):
        text = _drop_cr(r["value"])
        if strict_json(text)[0]:
            expected[(r["file_name"], r["line_no"])] = text
    assert got.keys() == expected.keys()
    for k, message in got.items():
        original = expected[k]
        if original.strip(" \t\r\n")[:1] in "[{":
            assert pairs(message) == pairs(original)
        else:
            assert message == original.strip(" \t\r\n")


def test_line_hygiene(spark, sf):
    got = {r.file_name: (r.lines, r.blank, r.with_bom, r.with_cr, r.invalid, r.repeated, r.max_chars)
           for r in audit.line_hygiene(spark, sf).collect()}
    per_file = {}
    for r in sorted(_lines(sf), key=lambda r: (r["file_name"], r["line_no"])):
        per_file.setdefault(r["file_name"], []).append(r["value"])
    expected = {}
    for name, values in per_file.items():
        expected[name] = (
            len(values),
            sum(v.strip(" \t\r\n") == "" for v in values),
            sum(v.startswith("\ufeff") for v in values),
            sum(v.endswith("\r") for v in values),
            sum(not strict_json(_drop_cr(v))[0] for v in values),
            sum(1 for a, b in zip(values, values[1:]) if a == b),
            max(len(v) for v in values))
    assert got == expected


def test_map_hooks(spark, sf):
    msgs = rows(table_path(sf, "beacon_messages"))
    lengths = {(r.topic, r.partition, r.offset): r.result for r in streams.map_records(spark, sf).collect()}
    for m in msgs:
        want = None if m["value"] is None else len(bytes(m["value"]).decode("utf-8", "replace"))
        assert lengths[(m["topic"], m["partition"], m["offset"])] == want
    flushes = streams.map_batches(spark, sf).collect()
    assert sum(r.rows for r in flushes) == len(msgs)
    assert max(r.rows for r in flushes) <= 5000


def test_custom_sink_receives_every_record_once(spark, sf):
    got = Counter((r.topic, r.partition, r.offset) for r in streams.custom_sink(spark, sf).collect())
    expected = Counter((m["topic"], m["partition"], m["offset"])
                       for m in rows(table_path(sf, "beacon_messages")) if m["value"] is not None)
    assert got == expected
