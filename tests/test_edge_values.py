"""Odd values and large counts that jobs must neither fail on nor lose."""

import datetime
import json

import pytest
from pyspark.sql import functions as F
from tidewater.functions.json import extract
from tidewater.operators import records
from tidewater.operators.delivery import delivery_reconciliation
from tidewater.session import configure
from tidewater.streaming import landing, runner


@pytest.fixture
def one(spark):
    configure(spark)
    return lambda text: spark.createDataFrame([(text,)], "text string").withColumn("rec", F.try_parse_json("text"))


@pytest.mark.parametrize("ts, year", [(1741000000000, 2025), (9223372036854775807, None), (-9223372036854775808, None)])
def test_event_times_out_of_range_are_null(one, ts, year):
    row = extract(one(json.dumps({"ts": ts})), "rec", {"at": ("$.ts", "timestamp")}).first()
    assert (row["at"] and row["at"].year) == year


@pytest.mark.parametrize("text, types", [
    ('{"fw1.0": 1.0, "n": 2, "list": [3.0]}', {"fw1.0": ("decimal", "double"), "n": ("integer", "bigint"), "list": ("array", "array<double>")}),
    ('{"v:1.0,beta": 1, "o": {"a, b: c": 1, "d": 2.0 }}',
     {"v:1.0,beta": ("integer", "bigint"), "o": ("object", "struct<`a, b: c`:bigint,d:double>")}),
    ('{"big": %s, "huge": 1e999, "s": "1.0,"}' % ("7" * 45), {"big": ("integer", "bigint"), "huge": ("decimal", "double"), "s": ("string", "string")}),
    ('{"k": 1.0, "k": "x", "k": 2}', {"k": ("integer", "string")}),
])
def test_kinds_and_types_of_odd_keys_and_numbers(spark, text, types):
    message = spark.createDataFrame([("t", 0, 0, text)], "topic string, partition int, offset long, value string")
    message = message.withColumn("value", F.encode("value", "UTF-8"))
    configure(spark)
    assert {r["field"]: r["kind"] for r in records.field_type_profile(message).collect()} == {k: kind for k, (kind, _) in types.items()}
    assert {r["field"]: r["data_type"] for r in records.infer_table(message).collect()} == {k: ddl for k, (_, ddl) in types.items()}


def test_topics_seen_only_in_receipts_are_reported(spark):
    receipts = spark.createDataFrame([("only-here", 0, None, None)], "topic string, partition int, offset long, error string")
    messages = spark.createDataFrame([("other", 0, 1)], "topic string, partition int, offset long")
    rows = {r["topic"]: r for r in delivery_reconciliation(receipts, messages).collect()}
    assert rows["only-here"]["failures"] == 0 and rows["other"]["unreceipted"] == 1


def test_every_micro_batch_is_logged(spark, tmp_path):
    for n in range(105):
        spark.range(n, n + 1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    runner.land(stream, lambda df, batch_id: df.count(), f"{tmp_path}/checkpoint", "logged", progress_log=f"{tmp_path}/log")
    assert spark.read.parquet(f"{tmp_path}/log").where("num_input_rows > 0").count() == 105


def test_one_large_micro_batch_leaves_only_the_newest_batches(spark, tmp_path):
    at = datetime.datetime(2025, 3, 1)
    rows = [(None, bytearray(json.dumps({"event_id": str(n)}).encode()), "t", 0, n, at, 0) for n in range(50)]
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{tmp_path}/in")
    read = spark.readStream.schema(columns).parquet(f"{tmp_path}/in")
    ring = landing.run_ring(spark, read, f"{tmp_path}/ring", size=10, slots=3)
    assert sorted({r["batch_no"] for r in ring.collect()}) == [2, 3, 4] and ring.count() == 30
    empty = landing.run_ring(spark, read.where("offset < 0"), f"{tmp_path}/none", size=10, slots=3)
    assert empty.count() == 0
