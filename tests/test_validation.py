"""Strict JSON validity, UTF-8 decoding and reject reasons against plain Python."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute import record, rows, strict_json, strict_text
from tidewater.functions.json import is_json_text
from tidewater.functions.text import decode_utf8
from tidewater.plans import audit
from tidewater.session import configure, table_path

# Made-up inputs for the test; the rejected ones are malformed on purpose.
ACCEPT = ['null', '42', '"s"', '[1,2]', '{"a":1,"a":2}', ' {"a":1}\r\n', '{"a" : 1 }', '[]', '{}',
          '{"":1}', '"\\ud800"', '1e999', '123456789012345678901234567890', '-0.5E+3']
REJECT = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1,}', '{"a":NaN}', "{'a':1}", '{"a":', '', ' ',
          '1,2', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"b":2', '\ufeff{"a":1}',
          '\f1', '\xa01', '12abc', 'truex', '01', '-', '1.', '.5', '[1,]', '{"a":"\x01"}',
          'Infinity', '-Infinity', '/*c*/1', '1 //c', '[1 2]', '{a:1}', '"\\x41"', '1 2', '"x"y']


def _validity(spark, texts):
    configure(spark)
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return {r.value: r.ok for r in df.select("value", is_json_text(F.col("value")).alias("ok")).collect()}


def test_edge_cases(spark):
    got = _validity(spark, ACCEPT + REJECT + [None])
    assert all(got[t] for t in ACCEPT)
    assert not any(got[t] for t in REJECT)
    assert got[None] is False


_pieces = st.sampled_from(['{', '}', '[', ']', ',', ':', '"a"', '"b\\n"', '1', '-2.5e3', 'true',
                           'null', 'NaN', ' ', '\t', '\n', 'x', "'", '\ufeff', '\\', '"'])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_pieces, max_size=12).map("".join), min_size=1, max_size=40))
def test_matches_python_json(spark, texts):
    got = _validity(spark, texts)
    for t in texts:
        assert got[t] == strict_json(t)[0], t


def test_whole_topic_matches_python(spark, sf):
    df = audit.messages(spark, sf).select(
        "topic", "partition", "offset", is_json_text(F.expr("CASE WHEN is_valid_utf8(CAST(value AS STRING)) "
                                                             "THEN CAST(value AS STRING) END")).alias("ok"),
        decode_utf8("value").alias("decoded"))
    spark_rows = {(r.topic, r.partition, r.offset): (r.ok, r.decoded) for r in df.collect()}
    for r in rows(table_path(sf, "beacon_messages")):
        ok, decoded = spark_rows[(r["topic"], r["partition"], r["offset"])]
        text = strict_text(r["value"])
        assert ok == strict_json(text)[0]
        expected = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        assert decoded == expected


def _python_reason(value):
    if value is None:
        return "null_value"
    text = strict_text(value)
    if text is None:
        return "invalid_utf8"
    if text.strip(" \t\r\n") == "":
        return "blank"
    ok, parsed = strict_json(text)
    if ok:
        return "ok" if isinstance(parsed, dict) else "not_object"
    try:
        json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))) \
            .raw_decode(text.lstrip(" \t\r\n"))
        return "trailing_text"
    except ValueError:
        return "invalid_json"


def test_reject_reasons(spark, sf):
    got = {(r.topic, r.reason): r.messages for r in audit.reject_reasons(spark, sf).collect()}
    expected = {}
    for r in rows(table_path(sf, "beacon_messages")):
        k = (r["topic"], _python_reason(r["value"]))
        expected[k] = expected.get(k, 0) + 1
    assert got == expected


def test_invalid_utf8_positions(spark, sf):
    got = {(r.topic, r.partition, r.offset): (r.bytes, r.first_bad)
           for r in audit.invalid_utf8_messages(spark, sf).collect()}
    expected = {}
    for r in rows(table_path(sf, "beacon_messages")):
        if r["value"] is not None and strict_text(r["value"]) is None:
            try:
                bytes(r["value"]).decode("utf-8")
            except UnicodeDecodeError as err:
                expected[(r["topic"], r["partition"], r["offset"])] = (len(r["value"]), err.start)
    assert got == expected and got


def test_records_are_objects(spark, sf):
    from tidewater.operators.records import records
    got = {(r.topic, r.partition, r.offset) for r in
           records(audit.messages(spark, sf)).select("topic", "partition", "offset").collect()}
    expected = {(r["topic"], r["partition"], r["offset"]) for r in rows(table_path(sf, "beacon_messages"))
                if record(r["value"]) is not None}
    assert got == expected
