"""Sinks round-trip their rows: CSV, text, objects, Arrow IPC, tables and topics."""

import csv
import io
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.brute import pairs, record, rows, strict_text
from tidewater.plans import audit, landing
from tidewater.session import configure, table_path, work_dir
from tidewater.sinks import arrow, files
from tidewater.sinks import topics as topic_sink
from tidewater.sources import topics

# Made-up rows for the test, chosen to break naive CSV handling.
HAZARDS = [(1, "  outer spaces  ", True, ["a", "b"]), (2, "comma, inside", False, []),
           (3, 'a "quoted" word', None, None), (4, "line\nbreak\r\nand CRLF", True, ["x\ny"]),
           (5, "", False, [""]), (6, None, None, None), (7, "ünïcødé ✓", True, ["é"])]


def test_csv_round_trip(spark):
    configure(spark)
    df = spark.createDataFrame(HAZARDS, "id bigint, text string, flag boolean, tags array<string>")
    flat = df.withColumn("tags", F.to_json("tags"))
    out = f"{work_dir(spark, 'test_csv')}/out"
    files.write_csv(flat, out)
    back = files.read_csv(spark, out, flat.schema)
    assert sorted(back.collect()) == sorted(flat.collect())


def test_text_lines_split_only_at_newline(spark):
    configure(spark)
    df = spark.createDataFrame([("a\nb",), ("",), ("c\r\nd\r",), (None,)], "value string")
    out = f"{work_dir(spark, 'test_text')}/out"
    files.write_text(df, out)
    got = Counter(r.value for r in files.read_text_lines(spark, out).collect())
    assert got == Counter(["a", "b", "", "c\r", "d\r"])


def test_arrow_export_one_file_per_group(spark):
    configure(spark)
    df = spark.range(0, 23).select(F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"),
                                   F.col("id").alias("offset"), F.floor(F.col("id") / 10).alias("batch_no"),
                                   F.col("id").cast("string").alias("value"))
    out = work_dir(spark, "test_arrow")
    manifest = arrow.export_arrow(df, f"{out}/files", ["topic", "partition", "batch_no"], "offset")
    manifest.write.parquet(f"{out}/manifest")
    listed = spark.read.parquet(f"{out}/manifest")
    assert listed.count() == 6 and listed.agg(F.sum("rows")).first()[0] == 23
    back = arrow.read_arrow(listed, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    names = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".arrow")]
    assert len(names) == 6 and not [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".tmp")]


def test_publish_keeps_keys_together_and_in_order(spark, sf):
    configure(spark)
    source = audit.messages(spark, sf, ["beacon-v2"])
    target = f"{work_dir(spark, 'test_publish')}/topics"
    topic_sink.to_archive(source, "copy", target, partitions=6)
    published = topics.read_archive(spark, target, ["copy"]).collect()
    assert Counter((r.key, r.value) for r in published) == Counter((r.key, r.value) for r in source.collect())
    by_key = {}
    for r in sorted(published, key=lambda r: (r.partition, r.offset)):
        if r.key is not None:
            by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    src_order = {}
    for r in sorted(source.collect(), key=lambda r: (r.partition, r.offset)):
        if r.key is not None:
            src_order.setdefault(r.key, []).append(r.value)
    dst_order = {}
    for r in sorted(published, key=lambda r: (r.partition, r.offset)):
        if r.key is not None:
            dst_order.setdefault(r.key, []).append(r.value)
    assert src_order == dst_order
    offsets = Counter((r.partition, r.offset) for r in published)
    assert max(offsets.values()) == 1


def _python_field(value):
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def test_land_topic_parquet_equals_batch_parse(spark, sf):
    landed = {(r.topic, r.partition, r.offset): (r.event_id, r.type, r.rssi, r.k)
              for r in landing.land_topic_parquet(spark, sf).collect()}
    expected = {}
    for r in rows(table_path(sf, "beacon_messages")):
        rec = record(r["value"])
        if rec is None:
            continue

        def s(v):
            return v if isinstance(v, str) else None

        def i(v):
            return v if isinstance(v, int) and not isinstance(v, bool) else None

        props = rec.get("props") if isinstance(rec.get("props"), dict) else {}
        expected[(r["topic"], r["partition"], r["offset"])] = (
            s(rec.get("event_id")), s(rec.get("type")), i(rec.get("rssi")), i(props.get("k")))
    assert landed == expected
    assert strict_text(b"ok") == "ok" and pairs('{"a":1}') == [("a", 1)]
