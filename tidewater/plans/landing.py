"""Landing jobs: topics streamed into files and tables, and sinks that round-trip.

Most streaming jobs read the archived topics as a stream where they are stored,
up to a number of bytes per micro-batch.  Jobs whose point is behaviour across micro-batches
(recovery drills, counters and state carried between micro-batches, a watermark)
take any stream of topic rows instead, as a broker delivers them.  Every micro-batch is written into its own folder, so a replay
replaces rather than duplicates it.  Each job works in a fresh folder under
the shared checkpoint root and returns what it landed, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tidewater.functions.exact_json import compact
from tidewater.functions.json import json_text_value
from tidewater.functions.text import decode_utf8, drop_one_cr
from tidewater.operators import records as rec_ops
from tidewater.operators.batching import number_in_partition
from tidewater.plans.audit import MESSAGES, RAW, V2, messages
from tidewater.session import checkpointed, configure, table_path, work_dir
from tidewater.sinks import arrow, csv_datasets, files, objects
from tidewater.sinks import topics as topic_sink
from tidewater.sources import topics
from tidewater.streaming import landing as stream_landing
from tidewater.streaming import runner

#: What a micro-batch of an archived topic takes up, in as many files as that is.
BYTES_PER_TRIGGER = 64 << 30


def in_place(spark: SparkSession, base: str, only_topics=None, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The archived topics streamed where they are stored, from the earliest
    offset: every file is read once."""
    configure(spark)
    # a pattern that only the table itself matches, be it a file or a folder
    path = table_path(base, MESSAGES)
    return topics.stream_archive(spark, f"{path[:-1]}[{path[-1]}]", only_topics,
                                 bytes_per_trigger=bytes_per_trigger)


def _fresh(spark: SparkSession, job: str) -> str:
    configure(spark)
    return work_dir(spark, job)


# --- reading and raw landing ---------------------------------------------------------

def topic_read(spark, base):
    """Both topics read as a stream from the earliest offsets, all columns unchanged."""
    work = _fresh(spark, "topic_read")
    stream = in_place(spark, base, [RAW, V2])
    out = f"{work}/out"
    stream_landing.land_exactly_once(stream, out, f"{work}/checkpoint", progress_log=f"{work}/progress")
    return runner.read_batches(spark, out, schema=_with_batch(topics.MESSAGE_SCHEMA))


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType())])


RAW_POSITION_SCHEMA = StructType([StructField("topic", StringType()),
                                  StructField("partition", IntegerType()),
                                  StructField("offset", LongType()),
                                  StructField("value", BinaryType())])


def resume_after_stop(spark, stream):
    """Raw messages of a stream landed exactly once across a failure between
    a micro-batch's write and its commit, and the restart that follows."""
    work = _fresh(spark, "resume_after_stop")
    out = f"{work}/out"
    stream_landing.land_exactly_once(stream.select("topic", "partition", "offset", "value"), out, f"{work}/checkpoint",
                                     drill=runner.FailOnce(after_batch=1),
                                     progress_log=f"{work}/progress")
    return runner.read_batches(spark, out, schema=_with_batch(RAW_POSITION_SCHEMA))


def fan_out(spark, stream):
    """One read of a topic's stream feeding two sinks, each holding every message
    once, also across a replayed micro-batch."""
    work = _fresh(spark, "fan_out")
    stream = stream.select("partition", "offset", "value")
    sinks = {"a": f"{work}/a", "b": f"{work}/b"}
    stream_landing.fan_out_to(stream, sinks, f"{work}/checkpoint", drill=runner.FailOnce(after_batch=1))
    landed = [runner.read_batches(spark, path).select(F.lit(name).alias("sink"), "partition", "offset")
              for name, path in sinks.items()]
    return landed[0].unionByName(landed[1]).groupBy("sink").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition", "offset").alias("distinct_positions"))


def stream_to_table(spark, base):
    """The message stream as a temporary view, projected with SQL; the result
    is still a stream, landed here and read back."""
    work = _fresh(spark, "stream_to_table")
    view = f"messages_{uuid.uuid4().hex[:8]}"
    in_place(spark, base, [RAW, V2]).createOrReplaceTempView(view)
    projected = spark.sql(
        f"SELECT topic, partition, offset, make_valid_utf8(CAST(value AS STRING)) AS value FROM {view}")
    out = f"{work}/out"
    stream_landing.land_exactly_once(projected, out, f"{work}/checkpoint")
    return runner.read_batches(spark, out).select("topic", "partition", "offset", "value")


def land_raw_table(spark, base):
    """beacon-raw inserted as text into a one-column Parquet table declared by
    DDL, through a streaming temporary view and a checkpointed table sink."""
    work = _fresh(spark, "land_raw_table")
    table = f"raw_landing_{uuid.uuid4().hex[:8]}"
    stream_landing.land_into_table(spark, in_place(spark, base, [RAW]), table, f"{work}/table",
                                   f"{work}/checkpoint")
    return spark.table(table)


# --- parsed landing -------------------------------------------------------------------

LANDED_COLUMNS = stream_landing.LANDED_COLUMNS
parsed_fields = stream_landing.parsed_fields


def _land_parsed(spark, base, job) -> str:
    work = _fresh(spark, job)
    out = f"{work}/landed"
    stream_landing.land_parsed(in_place(spark, base, [RAW, V2]), out, f"{work}/rejects",
                               f"{work}/checkpoint", progress_log=f"{work}/progress")
    return out


def land_topic_parquet(spark, base):
    """Both topics streamed from the earliest offset; valid object messages
    landed as Snappy Parquet (at most 100,000 rows per file), the rest as rejects."""
    out = _land_parsed(spark, base, "land_topic_parquet")
    return runner.read_batches(spark, out).select(*LANDED_COLUMNS)


def landed_type_summary(spark, base):
    """Events per type and their props.k total, computed from the landed files."""
    out = _land_parsed(spark, base, "landed_type_summary")
    landed = runner.read_batches(spark, out)
    return landed.groupBy("type").agg(F.count(F.lit(1)).alias("events"), F.sum("k").alias("k_sum"))


def land_time_labelled_objects(spark, base):
    """Valid messages of both topics re-serialised and stored one object each,
    under a name made of the message time in epoch seconds."""
    work = _fresh(spark, "land_time_labelled_objects")
    log = f"{work}/log"
    stream_landing.land_objects(in_place(spark, base, [RAW, V2]), f"{work}/objects", log,
                                f"{work}/rejects", f"{work}/checkpoint")
    return runner.read_batches(spark, log)


def land_text_with_metrics(spark, base):
    """beacon-raw printed and appended as text lines by one read, with a run
    metrics row (records, seconds, throughput) kept as a side output."""
    work = _fresh(spark, "land_text_with_metrics")
    log = f"{work}/log"
    metrics = stream_landing.land_text(in_place(spark, base, [RAW]), f"{work}/text", log,
                                       f"{work}/checkpoint")
    spark.createDataFrame([metrics], "records bigint, seconds double, records_per_second double, "
                                     "seconds_per_record double") \
        .write.mode("errorifexists").parquet(f"{work}/metrics")
    return runner.read_batches(spark, log)


def console_sink(spark, base):
    """Every message of the stream printed to the console; returns what was printed."""
    work = _fresh(spark, "console_sink")
    stream = in_place(spark, base, [RAW, V2]).where(F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", decode_utf8("value").alias("value"))
    log = f"{work}/log"

    def write(df, batch_id):
        df.persist()
        try:
            stream_landing.print_batch(df)
            runner.write_batch(df, log, batch_id)
        finally:
            df.unpersist()

    runner.land(stream, write, f"{work}/checkpoint", f"console_{uuid.uuid4().hex[:8]}")
    return runner.read_batches(spark, log)


def land_topic_csv(spark, base):
    """beacon-raw landed as CSV with the first record's keys as header, values
    aligned by key name; records with other keys and non-records are rejected."""
    work = _fresh(spark, "land_topic_csv")
    header = stream_landing.first_record_keys(rec_ops.records(messages(spark, base, [RAW])))
    log = f"{work}/log"
    stream_landing.land_csv(in_place(spark, base, [RAW]), header, f"{work}/csv", log,
                            f"{work}/rejects", f"{work}/checkpoint")
    return runner.read_batches(spark, log)


def stream_csv_append(spark, stream, dataset):
    """A topic's records appended to the CSV dataset at ``dataset`` from a stream;
    the whole dataset read back by its header."""
    work = _fresh(spark, "stream_csv_append")
    stream_landing.append_csv(stream, dataset, f"{work}/log", f"{work}/rejects", f"{work}/checkpoint")
    return csv_datasets.read_dataset(spark, dataset)


RING_SIZE, RING_SLOTS = stream_landing.RING_SIZE, stream_landing.RING_SLOTS
run_ring = stream_landing.run_ring


def land_rolling_ring(spark, stream):
    """Records cut into batches of 5,000 per partition by a checkpointed
    counter per partition, only the newest 100 batches kept, each in slot
    batch_no mod 100, as Parquet and Arrow IPC files; non-records rejected."""
    work = _fresh(spark, "land_rolling_ring")
    return run_ring(spark, stream, work)


ARROW_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                           StructField("offset", LongType()), StructField("batch_no", LongType()),
                           StructField("value", StringType())])


def arrow_export(spark, base):
    """Non-null messages of both topics as Arrow IPC files, one per batch of
    5,000 per partition; the files are read back through their manifest."""
    work = _fresh(spark, "arrow_export")
    present = messages(spark, base).where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", decode_utf8("value").alias("value"))
    batched = number_in_partition(present).withColumn(
        "batch_no", F.floor(F.col("n") / RING_SIZE).cast("bigint")).drop("n")
    manifest_path = f"{work}/manifest"
    arrow.export_arrow(batched.select(*ARROW_SCHEMA.fieldNames()), f"{work}/arrow",
                       ["topic", "partition", "batch_no"], "offset") \
        .write.mode("errorifexists").parquet(manifest_path)
    return arrow.read_arrow(spark.read.parquet(manifest_path), ARROW_SCHEMA)


# --- batch sinks -------------------------------------------------------------------------

def parquet_sink(spark, base):
    """All messages written as Snappy Parquet, at most 100,000 rows per file, and read back."""
    out = f"{_fresh(spark, 'parquet_sink')}/out"
    files.write_parquet(messages(spark, base), out)
    return spark.read.schema(topics.MESSAGE_SCHEMA).parquet(out)


def text_sink(spark, base):
    """Decoded beacon-raw messages appended as text lines and read back as lines."""
    out = f"{_fresh(spark, 'text_sink')}/out"
    files.write_text(messages(spark, base, [RAW]).select(decode_utf8("value").alias("value")), out)
    return files.read_text_lines(spark, out)


CSV_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                         StructField("offset", LongType()), StructField("event_id", StringType()),
                         StructField("device_id", StringType()), StructField("type", StringType()),
                         StructField("site", StringType()), StructField("rssi", LongType()),
                         StructField("battery", DoubleType())])


def csv_sink(spark, base):
    """Parsed records written as CSV with a header and read back unchanged."""
    out = f"{_fresh(spark, 'csv_sink')}/out"
    parsed = parsed_fields(messages(spark, base)).where("_accepted").select(*CSV_SCHEMA.fieldNames())
    files.write_csv(parsed, out)
    return files.read_csv(spark, out, CSV_SCHEMA)


def object_sink(spark, base):
    """Each decoded beacon-v2 message stored as its own object, in a folder per minute."""
    out = f"{_fresh(spark, 'object_sink')}/out"
    msgs = messages(spark, base, [V2]).where(F.col("value").isNotNull()).select(
        F.date_format("timestamp", "yyyyMMdd_HHmm").alias("folder"), decode_utf8("value").alias("body"))
    objects.write_objects(msgs, out, "folder")
    return objects.read_objects(spark, out)


def table_sink(spark, base):
    """Decoded messages of both topics inserted into a Parquet table declared
    by DDL and partitioned by topic, read back through the catalog."""
    work = _fresh(spark, "table_sink")
    table = f"messages_{uuid.uuid4().hex[:8]}"
    files.create_table(spark, table, "topic STRING, partition INT, offset BIGINT, value STRING",
                       f"{work}/table", partitioned_by=["topic"])
    decoded = messages(spark, base).select("partition", "offset", decode_utf8("value").alias("value"),
                                           "topic")
    decoded.write.insertInto(table)
    return spark.table(table).select("topic", "partition", "offset", "value")


def topic_publish(spark, base):
    """beacon-v2 copied into topic beacon-v2-copy, key and value bytes unchanged,
    each key in one partition in source order; the published topic read back."""
    work = _fresh(spark, "topic_publish")
    target = f"{work}/topics"
    topic_sink.to_archive(messages(spark, base, [V2]), "beacon-v2-copy", target, partitions=6)
    published = topics.read_archive(spark, target, ["beacon-v2-copy"])
    report = published.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    report.write.mode("errorifexists").parquet(f"{work}/report")
    return published.select("key", "value")


def publish_json_lines(spark, lines):
    """Export lines (file_name, line_no, value) checked strictly; valid lines
    published compactly to beacon-raw with a null key, invalid lines quarantined
    as they are, and a per-partition report of what was published."""
    work = _fresh(spark, "publish_json_lines")
    lines = lines.select("file_name", "line_no", "value", drop_one_cr("value").alias("_line"))
    parsed = lines.withColumn("_valid", json_text_value(F.col("_line")).isNotNull())
    parsed = checkpointed(parsed)
    valid = parsed.where("_valid")
    container = F.regexp_like(F.col("_line"), F.lit("^[ \\t\\n\\r]*[\\[{]"))
    trimmed = F.regexp_replace(F.col("_line"), "^[ \\t\\n\\r]+|[ \\t\\n\\r]+\\z", "")
    published = valid.select("file_name", "line_no",
                             F.when(container, compact("_line")).otherwise(trimmed)
                             .alias("message"))
    rejects = parsed.where(~F.col("_valid")).select(
        "file_name", "line_no", "value")
    rejects.write.mode("errorifexists").parquet(f"{work}/rejects")
    target = f"{work}/topics"
    as_messages = published.select(F.lit(None).cast("binary").alias("key"),
                                   F.encode("message", "UTF-8").alias("value"),
                                   "file_name", "line_no", F.current_timestamp().alias("timestamp"))
    topic_sink.to_archive(as_messages, RAW, target, partitions=12, order=["file_name", "line_no"])
    topics.read_archive(spark, target, [RAW]).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages")).write.mode("errorifexists").parquet(f"{work}/report")
    return published
