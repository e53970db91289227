"""Streaming analytics over topic streams, and the user-code hooks.

Update-mode aggregates are landed as a log of row versions per micro-batch;
the final result keeps the newest version of each key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tidewater.functions.json import extract, with_record
from tidewater.functions.text import decode_utf8
from tidewater.plans.audit import RAW, V2, messages
from tidewater.plans.landing import _fresh, in_place
from tidewater.streaming import aggregates, live, runner, udfs


def _records_with_time(stream):
    recs = with_record(stream).where(F.col("_rec").isNotNull())
    return extract(recs, "_rec", {"event_time": ("$.ts", "timestamp"),
                                  "device_id": ("$.device_id", "string"),
                                  "event_id": ("$.event_id", "string")}) \
        .select("topic", "partition", "offset", "timestamp", "event_time", "device_id", "event_id")


def _land_updates(spark, stream, work, name, mode="update"):
    out = f"{work}/versions"

    def start():
        return (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").outputMode(mode)
                .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
                .foreachBatch(lambda df, b: runner.write_batch(df.withColumn("batch_id", F.lit(b)),
                                                               out, b))
                .start())

    runner.run_to_completion(start)
    return spark.read.parquet(out)


def stream_minute_counts(spark, base):
    """Messages, keyed messages and distinct keys per topic and minute, kept
    up to date as messages arrive; late messages still count."""
    work = _fresh(spark, "stream_minute_counts")
    counts = aggregates.minute_counts(in_place(spark, base, [RAW, V2]))
    versions = _land_updates(spark, counts, work, "minute_counts")
    return runner.latest_version(versions, ["topic", "window_start"])


def hourly_active_devices(spark, base):
    """Records and exact distinct devices per topic and hour of event time."""
    work = _fresh(spark, "hourly_active_devices")
    recs = _records_with_time(in_place(spark, base, [RAW, V2])).where(
        F.col("event_time").isNotNull() & F.col("device_id").isNotNull())
    versions = _land_updates(spark, aggregates.hourly_devices(recs), work, "hourly_devices")
    return runner.latest_version(versions, ["topic", "hour"])


def stream_event_time_windows_watermarked(spark, stream):
    """Records per topic and event-time minute with a 10-minute watermark;
    windows are emitted once closed and records later than that are dropped."""
    work = _fresh(spark, "event_time_windows")
    recs = _records_with_time(stream).where(
        F.col("event_time").isNotNull())
    windows = aggregates.event_time_windows(recs, "10 minutes")
    return _land_updates(spark, windows, work, "event_windows", mode="append").drop("batch_id")


def stream_dedupe_event_ids(spark, stream):
    """Each event_id passed on once, the first time it is seen, across restarts."""
    work = _fresh(spark, "stream_dedupe_event_ids")
    recs = _records_with_time(stream).where(
        F.col("event_id").isNotNull())
    firsts = aggregates.first_seen(recs, "event_id").select("event_id", "topic", "partition", "offset")
    return _land_updates(spark, firsts, work, "dedupe", mode="append").drop("batch_id")


def stream_count_batches_with_gaps(spark, stream):
    """Exact count batches of 5,000 per partition on a stream whose offsets have
    gaps; one stored counter per partition carries on between micro-batches."""
    work = _fresh(spark, "stream_count_batches")

    def write(batch, batch_id):
        numbered = live.number_on(batch.select("topic", "partition", "offset"), batch_id, f"{work}/counters")
        runner.write_batch(numbered.select("topic", "partition", "offset", F.floor(F.col("n") / 5000).alias("batch_no"),
                                           F.pmod("n", F.lit(5000)).cast("int").alias("position")), f"{work}/out", batch_id)

    runner.land(stream, write, f"{work}/checkpoint", f"count_batches_{uuid.uuid4().hex[:8]}")
    return runner.read_batches(spark, f"{work}/out", schema="topic string, partition int, offset long, batch_no long, position int, batch_id long")


def message_length(text: str) -> int:
    """Example user function: the length of a message in Unicode code points."""
    return len(text)


def map_records(spark, base):
    """A user function (message length in characters) applied to every message."""
    msgs = messages(spark, base)
    return msgs.select("topic", "partition", "offset",
                       udfs.map_records(decode_utf8("value"), message_length, "bigint").alias("result"))


def map_batches(spark, base):
    """A user object with per-task state buffers records and reports each
    flush, including the partial buffer at the end of the task's input."""
    msgs = messages(spark, base).select("topic", "partition", "offset")
    return udfs.map_batches(msgs, lambda: udfs.BufferSummary(5000), udfs.BUFFER_SUMMARY_SCHEMA)


def custom_sink(spark, base):
    """Every record of the stream handed to user sink code (open, process,
    close per task and epoch) that writes JSON lines; the lines read back."""
    work = _fresh(spark, "custom_sink")
    stream = in_place(spark, base, [RAW, V2]).where(F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", decode_utf8("value").alias("value"))
    folder = f"{work}/sink"

    def start():
        return (stream.writeStream.queryName(f"custom_{uuid.uuid4().hex[:8]}")
                .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
                .foreach(udfs.JsonLinesWriter(folder)).start())

    runner.run_to_completion(start)
    schema = "topic string, partition int, offset bigint, value string"
    return spark.read.schema(schema).option("multiLine", "false").json(f"{folder}/*.jsonl")
