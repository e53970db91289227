"""Jobs over parsed records: parse, normalise, encode, keys, types and times.

A *record* is a message whose bytes are strict UTF-8 and exactly one JSON
object.  Records are read into Spark VARIANT values, so nested access, kinds
and type inference all stay inside the JVM.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidewater.functions.exact_json import compact
from tidewater.functions.json import (extract, json_kind, json_text_value, kinds_in_doubt,
                                      top_level_fields, with_record)
from tidewater.functions.text import JSON_WS_CLASS, decode_utf8, is_strict_utf8
from tidewater.operators.validate import with_validity


def records(messages: DataFrame) -> DataFrame:
    """Keep records only, adding ``_text`` (the JSON text) and ``_rec`` (its VARIANT)."""
    return with_record(messages).where(F.col("_rec").isNotNull()).drop("_valid")


BEACON_FIELDS = {
    "event_id": ("$.event_id", "string"), "device_id": ("$.device_id", "string"),
    "ts": ("$.ts", "text"), "type": ("$.type", "string"), "rssi": ("$.rssi", "bigint"),
    "battery": ("$.battery", "double"), "site": ("$.site", "string"),
    "_props": ("$.props", "object"), "k": ("$.props.k", "bigint"), "fw": ("$.props.fw", "string"),
    "_geo": ("$.props.geo", "object"), "lat": ("$.props.geo.lat", "double"),
    "lon": ("$.props.geo.lon", "double"),
}


def parse(messages: DataFrame) -> DataFrame:
    """Records with the declared beacon schema; other messages are left out.
    A field of another JSON type than declared, JSON null or absent is null."""
    typed = extract(records(messages), "_rec", BEACON_FIELDS)
    geo = F.when(F.col("_geo"), F.struct("lat", "lon"))
    props = F.when(F.col("_props"), F.struct("k", "fw", geo.alias("geo")))
    return typed.select("topic", "partition", "offset", F.struct(
        "event_id", "device_id", "ts", "type", "rssi", "battery", "site",
        props.alias("props")).alias("record"))


def normalize(messages: DataFrame, *keep: str) -> DataFrame:
    """Each valid message written compactly with the same meaning, beside its position or
    the columns to ``keep``.

    Objects and arrays are re-serialised token by token, which keeps key
    order and repeated keys and writes non-ASCII text as UTF-8.  A top-level
    scalar keeps its own JSON text with outer white space removed.
    """
    keep = keep or ("topic", "partition", "offset")
    valid = with_validity(messages).where("_valid")
    text = F.col("_text")
    trimmed = F.regexp_replace(text, f"^{JSON_WS_CLASS}+|{JSON_WS_CLASS}+\\z", "")
    container = F.regexp_like(text, F.lit(f"^{JSON_WS_CLASS}*[\\[{{]"))
    return valid.select(*keep, F.when(container, compact(text)).otherwise(trimmed).alias("normalized"))


def header(messages: DataFrame) -> DataFrame:
    """Top-level keys of each record in written order (a repeated key once, at
    its first place) and whether it is the first record of its topic, by
    least (partition, offset)."""
    recs = records(messages).select("topic", "partition", "offset",
                                    F.array_distinct(F.json_object_keys("_text")).alias("keys"))
    firsts = recs.groupBy("topic").agg(F.min(F.struct("partition", "offset")).alias("_first"))
    return (recs.join(firsts, "topic")
            .select("topic", "partition", "offset", "keys",
                    (F.struct("partition", "offset") == F.col("_first")).alias("first")))


def encode_progress(progress: DataFrame) -> DataFrame:
    """Progress rows as JSON messages: keys in schema order, nulls kept as
    ``null``, trigger_at in UTC with six fraction digits, no white space."""
    body = F.struct(
        "query_name", "run_id", "batch_id",
        F.date_format("trigger_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("trigger_at"),
        "num_input_rows", "duration_ms")
    return progress.select("query_name", "run_id", "batch_id",
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def _type_token(pattern: str, replacement: str):
    # A type token follows the start, a key's ": " or "ARRAY<", and ends at
    # ",", ">" or the end; key names never sit in that place.
    return (f"(?<=^|: |ARRAY<){pattern}(?=,|>|$)", replacement)


_TYPE_REWRITES = [
    _type_token("DECIMAL\\(\\d+,0\\)", "bigint"),
    _type_token("(DECIMAL\\(\\d+,\\d+\\)|DOUBLE|FLOAT)", "double"),
    _type_token("(BIGINT|INT|SMALLINT|TINYINT)", "bigint"),
    _type_token("(VOID|VARIANT|STRING|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY)", "string"),
    _type_token("BOOLEAN", "boolean"),
    ("(?<=^|: |ARRAY<)OBJECT<", "struct<"),
    ("(?<=^|: |ARRAY<)ARRAY<", "array<"),
    (": ", ":"),
    (", ", ","),
]


def spark_type_ddl(variant_type: Column) -> Column:
    """Turn a variant schema (``OBJECT<k: BIGINT>``) into the Spark type that
    JSON inference gives (``struct<k:bigint>``): integers bigint, other or
    mixed numbers double, a mix of anything else string, only nulls string."""
    def rewritten(part: Column) -> Column:
        for pattern, replacement in _TYPE_REWRITES:
            part = F.regexp_replace(part, pattern, replacement)
        return part

    # names with special characters stand between backticks and stay as they are
    parts = F.regexp_extract_all(variant_type, F.lit("`(?:[^`]|``)*+`|[^`]++"), F.lit(0))
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith("`"), part).otherwise(rewritten(part))), "")


_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+')


def _same_kind(token: re.Match) -> str:
    text = token[0]
    return text if text[0] == '"' else "0" if text.lstrip("-").isdigit() else "0.5"


def typed_pairs(text: str, every: bool = True) -> list[tuple[str, str]]:
    """Top-level (key, JSON text) pairs of an object text, with every number replaced by
    0 or 0.5, whichever is of its kind.  Repeated keys all count, or only the last."""
    objects = [[]]

    def remember(pairs: list[tuple[str, object]]) -> dict:
        objects[0] = pairs  # the outermost object ends last
        return dict(pairs)

    whole = json.loads(_STRING_OR_NUMBER.sub(_same_kind, text), object_pairs_hook=remember)
    return [(key, json.dumps(value)) for key, value in (objects[0] if every else whole.items())]


_PAIRS = ArrayType(StructType([StructField("field", StringType()), StructField("value", StringType())]))


def _pairs_udf(every: bool):
    @F.pandas_udf(_PAIRS)
    def pairs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else [{"field": k, "value": v} for k, v in typed_pairs(t, every)])

    return pairs


def field_values(recs: DataFrame, *keep: str, every: bool = True, mark: bool = False) -> DataFrame:
    """One row per top-level (field, v) of each record, for its kind and type only.  With
    ``mark`` each record has one more row, without a field, to count records by.

    ``v`` is the value's VARIANT.  Where that may hide how a number is written, or where a
    record repeats a key and ``every`` value counts, a small Python helper lists the values
    instead.  All other records hand it a null, so they cost it next to nothing and the
    records are read once."""
    keys = F.json_object_keys("_text")
    repeats = F.size(keys) > F.size(F.array_distinct(keys))
    odd = kinds_in_doubt("_text") | repeats if every else kinds_in_doubt("_text")
    listed = recs.select(*keep, "_rec", _pairs_udf(every)(F.when(odd, F.col("_text"))).alias("_pairs"))
    typed = F.transform("_pairs", lambda p: F.struct(p["field"].alias("key"), F.parse_json(p["value"]).alias("value")))
    pairs = F.when(F.col("_pairs").isNotNull(), typed).otherwise(F.map_entries(top_level_fields("_rec")))
    if mark:
        pairs = F.concat(pairs, F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))))
    return listed.select(*keep, F.explode(pairs).alias("_p")).select(*keep, F.col("_p.key").alias("field"), F.col("_p.value").alias("v"))


def infer_table(messages: DataFrame) -> DataFrame:
    """One row per top-level key (case-sensitive) with its merged type.

    Types merge as an aggregate with partial aggregation, so a hot key costs
    no more than any other and nothing is collected in one place."""
    merged = field_values(records(messages)).groupBy("field").agg(F.expr("schema_of_variant_agg(v)").alias("_vt"))
    return merged.select("field", spark_type_ddl(F.col("_vt")).alias("data_type"))


def field_type_profile(messages: DataFrame) -> DataFrame:
    """Per topic, field and JSON kind (``missing`` included): how many records.

    Present kinds are counted from the exploded fields; ``missing`` is the
    topic's record count minus the field's present count, so no record is
    ever paired with a field it lacks, and the topic is read once."""
    counted = (field_values(records(messages), "topic", every=False, mark=True)
               .groupBy("topic", "field", json_kind(F.col("v")).alias("kind"))
               .agg(F.count(F.lit(1)).alias("records")))
    # a field has a handful of kinds, so from here on there is a row per field
    fields = (counted.groupBy("topic", "field")
              .agg(F.collect_list(F.struct("kind", "records")).alias("kinds"), F.sum("records").alias("present"))
              .withColumn("all", F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("topic"))))
    missing = F.array(F.struct(F.lit("missing").alias("kind"), (F.col("all") - F.col("present")).alias("records")))
    return (fields.where("field is not null").select("topic", "field", F.inline(F.concat("kinds", missing)))
            .where("records > 0"))


def key_set_drift(messages: DataFrame) -> DataFrame:
    """Sets of top-level keys per topic: how often, first and last seen."""
    key_set = F.array_join(F.array_sort(F.array_distinct(F.json_object_keys("_text"))), ",")
    return (records(messages).groupBy("topic", key_set.alias("key_set"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def simple_lower(text: str) -> str:
    """Unicode simple lower-casing: each character lowered on its own (so no
    context rules such as a final sigma), with U+0130 mapped to ``i`` rather
    than to ``i`` plus a combining dot."""
    return "".join("i" if c == "\u0130" else c.lower() for c in text)


@F.pandas_udf(StringType())
def simple_lower_udf(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else simple_lower(k))


def case_conflict_keys(messages: DataFrame) -> DataFrame:
    """Top-level key spellings that differ only in letter case, with how many
    records hold each.  The per-spelling counts are a small table (one row per
    distinct spelling), so lower-casing and the grouping by lower-case form
    run on that table only."""
    spellings = (records(messages)
                 .select(F.explode(F.array_distinct(F.json_object_keys("_text"))).alias("key"))
                 .groupBy("key").agg(F.count(F.lit(1)).alias("records"))
                 .withColumn("lower_key", simple_lower_udf("key")))
    conflicted = (spellings.groupBy("lower_key").agg(F.count(F.lit(1)).alias("_spellings"))
                  .where(F.col("_spellings") >= 2))
    return spellings.join(conflicted, "lower_key").select("lower_key", "key", "records")


def repeated_keys(messages: DataFrame) -> DataFrame:
    """(record, top-level key) pairs where the key is written more than once.

    Counting happens inside each row with array functions; only records whose
    key list has repeats are exploded, and nothing is shuffled."""
    keyed = records(messages).select("topic", "partition", "offset",
                                     F.json_object_keys("_text").alias("_keys"))
    repeated = keyed.where(F.size("_keys") > F.size(F.array_distinct("_keys")))
    counted = repeated.select(
        "topic", "partition", "offset",
        F.explode(F.transform(F.array_distinct("_keys"),
                              lambda k: F.struct(k.alias("key"),
                                                 F.size(F.filter("_keys", lambda x: x == k))
                                                 .cast("bigint").alias("occurrences")))).alias("_k"))
    return (counted.select("topic", "partition", "offset", "_k.key", "_k.occurrences")
            .where(F.col("occurrences") > 1))


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Records whose message key (valid UTF-8) differs from their device_id."""
    keyed = messages.where(F.col("key").isNotNull() & is_strict_utf8("key"))
    recs = extract(records(keyed), "_rec", {"device_id": ("$.device_id", "string")}).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key_text"), "device_id")
    return recs.where(F.col("device_id").isNull() | (F.col("device_id") != F.col("key_text")))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Records with ``event_time`` from their ``ts`` field, where it has one."""
    return (extract(records(messages), "_rec", {"event_time": ("$.ts", "timestamp")})
            .where(F.col("event_time").isNotNull()))


def lag_seconds(message_time: Column, event: Column) -> Column:
    return (F.unix_micros(message_time) - F.unix_micros(event)) / F.lit(1_000_000.0)


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records whose event time trails their message time by more than the threshold."""
    timed = with_event_time(messages).withColumn(
        "lag_seconds", lag_seconds(F.col("timestamp"), F.col("event_time")))
    return (timed.where(F.col("lag_seconds") > threshold_seconds)
            .select("topic", "partition", "offset", "event_time",
                    F.col("timestamp").alias("message_time"), "lag_seconds"))


def dedupe_event_ids(messages: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first, and how many copies."""
    ids = extract(records(messages), "_rec", {"event_id": ("$.event_id", "string")}).select(
        "topic", "partition", "offset", "timestamp", "event_id")
    first = F.min_by(F.struct("topic", "partition", "offset"),
                     F.struct("timestamp", "topic", "partition", "offset"))
    return (ids.where(F.col("event_id").isNotNull()).groupBy("event_id")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("event_id", "_first.topic", "_first.partition", "_first.offset", "copies"))


def latest_per_second(messages: DataFrame) -> DataFrame:
    """For each second of message time, only the last valid message survives,
    last by (timestamp, partition, offset): the result of storing one object
    per second under a name made of that second."""
    valid = with_validity(messages).where("_valid")
    last = F.max_by(F.struct("partition", "offset", F.col("_text").alias("value")),
                    F.struct("timestamp", "partition", "offset"))
    return (valid.groupBy(F.date_trunc("second", "timestamp").alias("second"))
            .agg(last.alias("_last"))
            .select("second", "_last.partition", "_last.offset", "_last.value"))


def decoded(messages: DataFrame) -> DataFrame:
    """Position and decoded text of every message."""
    return messages.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


__all__ = ["records", "parse", "normalize", "header", "encode_progress", "infer_table",
           "field_type_profile", "key_set_drift", "case_conflict_keys", "repeated_keys",
           "key_payload_mismatch", "late_messages", "dedupe_event_ids", "latest_per_second",
           "with_event_time", "lag_seconds", "decoded", "spark_type_ddl", "json_text_value",
           "BEACON_FIELDS"]
