"""Record jobs checked row by row against the same rules written in plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

from tests.brute import kind, pairs, record, rows, strict_json, strict_text, top_level_values
from tidewater.plans import audit
from tidewater.session import table_path


def _messages(sf):
    return rows(table_path(sf, "beacon_messages"))


def _records(sf):
    for r in _messages(sf):
        rec = record(r["value"])
        if rec is not None:
            yield r, rec, strict_text(r["value"])


def _typed(value, want):
    if want == "string":
        return value if isinstance(value, str) else None
    if want == "bigint":
        ok = isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63
        return value if ok else None
    if want == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def test_json_parse(spark, sf):
    got = {(r.topic, r.partition, r.offset): r.record.asDict(recursive=True)
           for r in audit.json_parse(spark, sf).collect()}
    expected = {}
    for r, rec, _ in _records(sf):
        props = rec.get("props") if isinstance(rec.get("props"), dict) else None
        geo = props.get("geo") if props and isinstance(props.get("geo"), dict) else None
        ts = rec.get("ts")
        ts = ts if isinstance(ts, str) else (json.dumps(ts) if _typed(ts, "double") is not None else None)
        expected[(r["topic"], r["partition"], r["offset"])] = {
            "event_id": _typed(rec.get("event_id"), "string"),
            "device_id": _typed(rec.get("device_id"), "string"),
            "ts": ts, "type": _typed(rec.get("type"), "string"),
            "rssi": _typed(rec.get("rssi"), "bigint"),
            "battery": _typed(rec.get("battery"), "double"),
            "site": _typed(rec.get("site"), "string"),
            "props": None if props is None else {
                "k": _typed(props.get("k"), "bigint"), "fw": _typed(props.get("fw"), "string"),
                "geo": None if geo is None else {"lat": _typed(geo.get("lat"), "double"),
                                                 "lon": _typed(geo.get("lon"), "double")}}}
    assert got == expected


def test_json_normalize(spark, sf):
    got = {(r.topic, r.partition, r.offset): r.normalized for r in audit.json_normalize(spark, sf).collect()}
    expected = {}
    for r in _messages(sf):
        ok, value = strict_json(strict_text(r["value"]))
        if ok:
            expected[(r["topic"], r["partition"], r["offset"])] = strict_text(r["value"])
    assert got.keys() == expected.keys()
    for k, text in got.items():
        assert pairs(text) == pairs(expected[k])
        assert not any(c in text for c in "\n\r\t") or text.strip() == text
        assert strict_json(text)[0]


def test_json_header(spark, sf):
    got = {(r.topic, r.partition, r.offset): (r["keys"], r.first) for r in audit.json_header(spark, sf).collect()}
    expected, first = {}, {}
    for r, _, text in _records(sf):
        keys = list(dict.fromkeys(k for k, _ in pairs(text)))
        pos = (r["topic"], r["partition"], r["offset"])
        expected[pos] = keys
        first[r["topic"]] = min(first.get(r["topic"], (1 << 40, 1 << 62)), (r["partition"], r["offset"]))
    assert got.keys() == expected.keys()
    for pos, (keys, is_first) in got.items():
        assert keys == expected[pos]
        assert is_first == ((pos[1], pos[2]) == first[pos[0]])


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} <= {"bigint", "double"}:
        return "double"
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: _merge(a.get(k), b.get(k)) for k in set(a) | set(b)}
    if isinstance(a, tuple) and isinstance(b, tuple):
        return ("array", _merge(a[1], b[1]))
    return "string"


def _type_of(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return {k: _type_of(v) for k, v in value.items()}
    merged = None
    for v in value:
        merged = _merge(merged, _type_of(v))
    return ("array", merged)


def _ddl(t):
    if t is None:
        return "string"
    if isinstance(t, dict):
        return "struct<" + ",".join(f"{k}:{_ddl(t[k])}" for k in sorted(t)) + ">"
    if isinstance(t, tuple):
        return f"array<{_ddl(t[1])}>"
    return t


def test_json_infer_table(spark, sf):
    got = {r.field: r.data_type for r in audit.json_infer_table(spark, sf).collect()}
    merged = {}
    for _, _, text in _records(sf):
        for k, v in top_level_values(text):
            merged[k] = _merge(merged.get(k), _type_of(v)) if k in merged else _type_of(v)
    assert got == {k: _ddl(t) for k, t in merged.items()}


def test_field_type_profile(spark, sf):
    got = {(r.topic, r.field, r.kind): r.records for r in audit.field_type_profile(spark, sf).collect()}
    per_topic, fields = Counter(), defaultdict(set)
    present = Counter()
    for r, rec, _ in _records(sf):
        per_topic[r["topic"]] += 1
        for k, v in rec.items():
            fields[r["topic"]].add(k)
            present[(r["topic"], k, kind(v))] += 1
    expected = dict(present)
    for topic, names in fields.items():
        for f in names:
            have = sum(n for (t, k, _), n in present.items() if t == topic and k == f)
            if per_topic[topic] > have:
                expected[(topic, f, "missing")] = per_topic[topic] - have
    assert got == expected


def test_key_sets_conflicts_and_repeats(spark, sf):
    drift = {(r.topic, r.key_set): r.records for r in audit.key_set_drift(spark, sf).collect()}
    expected_drift = Counter()
    spellings = Counter()
    repeats = {}
    for r, rec, text in _records(sf):
        expected_drift[(r["topic"], ",".join(sorted(rec)))] += 1
        for k in set(rec):
            spellings[k] += 1
        counts = Counter(k for k, _ in pairs(text))
        for k, n in counts.items():
            if n > 1:
                repeats[(r["topic"], r["partition"], r["offset"], k)] = n
    assert drift == dict(expected_drift)
    lower = defaultdict(set)
    for k in spellings:
        lower["".join("i" if c == "\u0130" else c.lower() for c in k)].add(k)
    expected_conflicts = {(lk, k, spellings[k]) for lk, ks in lower.items() if len(ks) > 1 for k in ks}
    got_conflicts = {(r.lower_key, r.key, r.records) for r in audit.case_conflict_keys(spark, sf).collect()}
    assert got_conflicts == expected_conflicts
    got_repeats = {(r.topic, r.partition, r.offset, r.key): r.occurrences
                   for r in audit.repeated_json_keys(spark, sf).collect()}
    assert got_repeats == repeats


def _event_time(value):
    import re
    if isinstance(value, int) and not isinstance(value, bool):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=value)
    if isinstance(value, str) and re.fullmatch(
            r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", value):
        return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return None


def test_late_messages_and_mismatch(spark, sf):
    late = {(r.topic, r.partition, r.offset): round(r.lag_seconds, 3)
            for r in audit.late_messages(spark, sf).collect()}
    mismatch = {(r.topic, r.partition, r.offset): (r.key_text, r.device_id)
                for r in audit.key_payload_mismatch(spark, sf).collect()}
    expected_late, expected_mismatch = {}, {}
    for r, rec, _ in _records(sf):
        pos = (r["topic"], r["partition"], r["offset"])
        et = _event_time(rec.get("ts"))
        if et is not None:
            lag = (r["timestamp"] - et).total_seconds()
            if lag > 3600:
                expected_late[pos] = round(lag, 3)
        key = strict_text(r["key"])
        if key is not None:
            dev = rec.get("device_id") if isinstance(rec.get("device_id"), str) else None
            if dev != key:
                expected_mismatch[pos] = (key, dev)
    assert late == expected_late and late
    assert mismatch == expected_mismatch


def test_dedupe_event_ids_and_latest_per_second(spark, sf):
    got = {r.event_id: (r.topic, r.partition, r.offset, r.copies)
           for r in audit.dedupe_event_ids(spark, sf).collect()}
    best, copies = {}, Counter()
    for r, rec, _ in _records(sf):
        eid = rec.get("event_id")
        if isinstance(eid, str):
            copies[eid] += 1
            cand = (r["timestamp"], r["topic"], r["partition"], r["offset"])
            best[eid] = min(best.get(eid, cand), cand)
    assert got == {e: (b[1], b[2], b[3], copies[e]) for e, b in best.items()}

    latest = {r.second: (r.partition, r.offset) for r in audit.latest_per_second(spark, sf).collect()}
    expected = {}
    for r in _messages(sf):
        if r["topic"] == "beacon-v2" and strict_json(strict_text(r["value"]))[0]:
            sec = r["timestamp"].replace(microsecond=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
            cand = (r["timestamp"], r["partition"], r["offset"])
            expected[sec] = max(expected.get(sec, cand), cand)
    assert latest == {s: (c[1], c[2]) for s, c in expected.items()}


def test_schema_evolution_log(spark, sf):
    got = {(r.topic, r.partition, r.batch_no, r.field): (r.data_type, r.records_so_far)
           for r in audit.schema_evolution_log(spark, sf).collect()}
    by_partition = defaultdict(list)
    for r in _messages(sf):
        by_partition[(r["topic"], r["partition"])].append(r)
    expected = {}
    for (topic, part), msgs in by_partition.items():
        msgs.sort(key=lambda r: r["offset"])
        schema, seen = {}, 0
        for b in range(0, len(msgs), 5000):
            batch_no = b // 5000
            before = dict(schema)
            for r in msgs[b:b + 5000]:
                rec = record(r["value"])
                if rec is None:
                    continue
                seen += 1
                for k, v in top_level_values(strict_text(r["value"])):
                    schema[k] = _merge(schema.get(k), _type_of(v)) if k in schema else _type_of(v)
                    schema.setdefault(k, None)
            for k in schema:
                if k not in before or _ddl(before[k]) != _ddl(schema[k]):
                    expected[(topic, part, batch_no, k)] = (_ddl(schema[k]), seen)
    assert got == expected
