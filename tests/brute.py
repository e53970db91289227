"""Plain-Python statements of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def _no_constants(name):
    raise ValueError(name)


def strict_json(text):
    """(True, value) when ``text`` is exactly one RFC 8259 JSON value."""
    if text is None or text.startswith("\ufeff"):
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def strict_text(data):
    if data is None:
        return None
    try:
        return bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None


def record(data):
    """The dict of a message that is strict UTF-8 and one JSON object, else None."""
    ok, value = strict_json(strict_text(data))
    return value if ok and isinstance(value, dict) else None


def pairs(text):
    """Top-level (key, value) pairs of an object text, repeats and order kept."""
    return json.loads(text, object_pairs_hook=lambda p: p, parse_constant=_no_constants)


def rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "decimal"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"



class _TopPairs(list):
    """Pairs of one decoded JSON object, written order and repeats kept."""


def _nested(value):
    if isinstance(value, _TopPairs):
        return {k: _nested(v) for k, v in value}
    if isinstance(value, list):
        return [_nested(v) for v in value]
    return value


def top_level_values(text):
    """Every top-level (key, value) of an object text, repeated keys included;
    nested objects as dicts."""
    return [(k, _nested(v)) for k, v in json.loads(text, object_pairs_hook=_TopPairs)]
