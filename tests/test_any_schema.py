"""Landing records of any schema, and records found in broken messages."""

import json
import random

import pytest

from tests.brute import strict_json
from tidewater.operators import recovery
from tidewater.operators.records import records
from tidewater.session import configure

LAYOUT = "topic string, partition int, offset long, value binary"


def messages(spark, texts):
    return spark.createDataFrame([("t", 0, n, bytearray(t.encode())) for n, t in enumerate(texts)], LAYOUT)


def brute_objects(text):
    """Prefixes that parse as one object, found by trying every end."""
    found, rest = [], text.removeprefix("﻿").lstrip(" \t\n\r")
    while rest.startswith("{"):
        end = next((n for n in range(1, len(rest) + 1) if rest[n - 1] == "}" and strict_json(rest[:n])[0]), None)
        if end is None:
            break
        found.append(rest[:end])
        rest = rest[end:].lstrip(" \t\n\r")
    return found


def test_leading_objects_equal_a_search_of_all_ends():
    # deliberately broken texts, made up for the test
    draw, decoder = random.Random(5), recovery.strict_decoder()
    parts = ['{"a":1}', '{"a":{"b":"}"}}', " ", "\n", ",", "{", "}", '{"a":NaN}', "{'a':1}", '{"q":"\\""}', '{"a":1,}', "[1]", "x", '"', "﻿", '{"a":1e999,"a":2}', "{}"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(6)))
        assert recovery.leading_objects(text, decoder) == brute_objects(text), text


def test_messages_without_a_record_keep_their_bytes(spark):
    texts = ['{"a":1}{"a":2} x', '{"a":1}', '{"a":', ' {"a":1},', "[1] {}"]
    rows = messages(configure(spark), texts).union(spark.createDataFrame([("t", 0, 9, bytearray(b'{"a":"\xff"}')), ("t", 0, 10, None)], LAYOUT))
    found = {r["offset"]: (r["items"], bytes(r["value"])) for r in recovery.with_recovered(rows).collect()}
    assert {n: items for n, (items, _) in found.items()} == {0: ['{"a":1}', '{"a":2}'], 2: [], 3: ['{"a":1}'], 4: [], 9: ['{"a":"�"}']}
    assert found[9][1] == b'{"a":"\xff"}'
