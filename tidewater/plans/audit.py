"""Batch jobs over an archived topic and its side tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` (beacon_messages, beacon_lines, delivery_receipts,
batch_progress, consumer_offsets, landed_raw) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import (batching, delivery, offsets, profiles, progress, records,
                                 schema_log, sessions, validate)
from tidewater.session import checkpointed, configure, table_path, work_dir
from tidewater.sinks.keyed_tables import KeyedTable
from tidewater.sources import topics
from tidewater.sources.tables import load

MESSAGES = "beacon_messages"
V2 = "beacon-v2"
RAW = "beacon-raw"


def messages(spark: SparkSession, base: str, only_topics=None) -> DataFrame:
    configure(spark)
    return topics.read_archive(spark, table_path(base, MESSAGES), only_topics)


# --- decoding and validation -------------------------------------------------

def decode_value(spark, base):
    """Every message with its bytes decoded as UTF-8 (bad sequences become U+FFFD)."""
    return records.decoded(messages(spark, base))


def project_cast(spark, base):
    """Each message reduced to one text column ``value``, as the raw sink table expects."""
    return messages(spark, base).select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def json_valid_filter(spark, base):
    """Messages that are exactly one valid JSON value."""
    return validate.valid_messages(messages(spark, base))


def json_rejects(spark, base):
    """Messages that are not exactly one valid JSON value, written to a rejects table."""
    path = work_dir(configure(spark), "json_rejects")
    validate.rejected_messages(messages(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def reject_reasons(spark, base):
    """Messages per topic by the first reason they are not a JSON object record."""
    return validate.reject_reasons(messages(spark, base))


def invalid_utf8_messages(spark, base):
    """Messages that are not well-formed UTF-8, with the first bad byte."""
    return validate.invalid_utf8_messages(messages(spark, base))


# --- records --------------------------------------------------------------

def json_parse(spark, base):
    """Records parsed into the declared beacon schema."""
    return records.parse(messages(spark, base))


def json_normalize(spark, base):
    """Valid messages re-serialised compactly with the same meaning."""
    return records.normalize(messages(spark, base))


def json_header(spark, base):
    """Top-level keys of each record, and the first record of each topic."""
    return records.header(messages(spark, base))


def json_infer_table(spark, base):
    """One inferred table schema over all records: field and Spark type."""
    return records.infer_table(messages(spark, base))


def json_encode(spark, base):
    """Progress rows serialised as lossless JSON messages."""
    return records.encode_progress(load(spark, base, "batch_progress"))


def field_type_profile(spark, base):
    """Records per topic, top-level field and JSON kind (missing included)."""
    return records.field_type_profile(messages(spark, base))


def key_set_drift(spark, base):
    """Sets of top-level keys per topic, with counts and first/last sighting."""
    return records.key_set_drift(messages(spark, base))


def case_conflict_keys(spark, base):
    """Top-level key spellings that collide when letter case is ignored."""
    return records.case_conflict_keys(messages(spark, base))


def repeated_json_keys(spark, base):
    """Records in which a top-level key is written more than once."""
    return records.repeated_keys(messages(spark, base))


def key_payload_mismatch(spark, base):
    """Records whose message key names another device than their payload."""
    return records.key_payload_mismatch(messages(spark, base))


def late_messages(spark, base):
    """Records whose event time trails their message time by more than an hour."""
    return records.late_messages(messages(spark, base))


def dedupe_event_ids(spark, base):
    """One record per event_id, the first to arrive."""
    return records.dedupe_event_ids(messages(spark, base))


def latest_per_second(spark, base):
    """The last valid beacon-v2 message of each second of message time."""
    return records.latest_per_second(messages(spark, base, [V2]))


def schema_evolution_log(spark, base):
    """Per partition and count batch: fields that appear or widen."""
    return schema_log.schema_evolution_log(messages(spark, base))


# --- labels and time ranges ------------------------------------------------------

def ingest_time_label(spark, base):
    """Epoch seconds and a yyyyMMdd_HHmmss_ffffff label of each message time."""
    return messages(spark, base).select(
        "topic", "partition", "offset",
        F.unix_seconds("timestamp").alias("epoch_seconds"),
        F.date_format("timestamp", "yyyyMMdd_HHmmss_SSSSSS").alias("label"))


def topic_read_range(spark, base):
    """Replay of 2025-03-05 to 2025-03-08 by offsets-for-times per partition."""
    return topics.read_range(messages(spark, base), "2025-03-05 00:00:00", "2025-03-08 00:00:00")


# --- profiles ----------------------------------------------------------------------

def message_size_profile(spark, base):
    """Per topic: messages, tombstones, empty bodies, total/largest/mean size."""
    return profiles.message_size_profile(messages(spark, base))


def partition_skew(spark, base):
    """How unevenly messages spread over each topic's partitions."""
    return profiles.partition_skew(messages(spark, base))


def top_device_keys(spark, base):
    """The 20 busiest keys per topic, ties included."""
    return profiles.top_keys(messages(spark, base), 20)


def approx_heavy_devices(spark, base):
    """Keys carrying at least 1% of their topic's keyed messages."""
    return profiles.heavy_keys(messages(spark, base), 0.01)


def approx_hourly_devices(spark, base):
    """Messages and approximate distinct keys per topic and hour."""
    return profiles.hourly_devices(messages(spark, base))


def approx_size_quantiles(spark, base):
    """Approximate median, 90th and 99th percentile body size per topic."""
    return profiles.size_quantiles(messages(spark, base))


def approx_event_lag_quantiles(spark, base):
    """Approximate quantiles of event-time lag per topic."""
    return profiles.event_lag_quantiles(messages(spark, base))


# --- batches, offsets and landing ----------------------------------------------------

def count_batches(spark, base):
    """Count batches of 5,000 messages per partition, tail included."""
    return batching.count_batches(messages(spark, base), 5000, include_tail=True)


def count_batches_no_tail(spark, base):
    """Complete count batches of 100,000 messages per partition only."""
    return batching.count_batches(messages(spark, base), 100_000, include_tail=False)


def ring_retention(spark, base):
    """The newest 100 count batches of 5,000 per partition, stored in a ring of slots for
    each partition; the slots read back."""
    msgs = messages(spark, base)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in msgs.schema if f.name not in ("topic", "partition"))
    ring = KeyedTable(work_dir(configure(spark), "ring_retention"), f"{columns}, batch_no long", "topic string, partition int, slot int")
    kept = checkpointed(batching.ring_retention(msgs, 5000, 100))
    ring.create(spark).apply(batching.in_batches(msgs, kept), 0, lambda stored, new: new, buckets=kept)
    return batching.summarize_batches(ring.read(spark), "slot").select(
        "topic", "partition", "batch_no", "slot", "rows", "first_offset", "last_offset")


def offset_gaps(spark, base):
    """Runs of missing offsets inside each partition."""
    return offsets.offset_gaps(messages(spark, base))


def dedupe_retried_messages(spark, base):
    """Producer retries collapsed to their first copy."""
    return offsets.dedupe_retries(messages(spark, base))


def dedupe_landed_raw(spark, base):
    """The raw landing table with one row per source position."""
    return offsets.dedupe_landed(load(spark, base, "landed_raw"))


def unlanded_messages(spark, base):
    """beacon-raw messages the raw landing table does not hold yet."""
    return offsets.unlanded(messages(spark, base, [RAW]), load(spark, base, "landed_raw"))


def consumer_lag(spark, base):
    """Resume offset and remaining messages per consumer group and partition."""
    return offsets.consumer_lag(load(spark, base, "consumer_offsets"), messages(spark, base))


def commit_regressions(spark, base):
    """Offset commits that moved a consumer group backwards."""
    return offsets.commit_regressions(load(spark, base, "consumer_offsets"))


def device_sessions(spark, base):
    """Activity sessions per device, split by 30 minutes of silence."""
    return sessions.device_sessions(messages(spark, base), 30)


# --- delivery and progress ------------------------------------------------------------

def delivery_report(spark, base):
    """Delivered offsets and failures per topic and partition."""
    return delivery.delivery_report(load(spark, base, "delivery_receipts"))


def delivery_reconciliation(spark, base):
    """Receipts matched against the archived topic, per topic."""
    return delivery.delivery_reconciliation(load(spark, base, "delivery_receipts"),
                                            messages(spark, base))


def ingest_metrics(spark, base):
    """Records, seconds and throughput per landing job."""
    return progress.ingest_metrics(load(spark, base, "batch_progress"))


def run_throughput(spark, base):
    """Throughput of every start of every landing job."""
    return progress.run_throughput(load(spark, base, "batch_progress"))


def replayed_batches(spark, base):
    """Micro-batches that ran more than once."""
    return progress.replayed_batches(load(spark, base, "batch_progress"))


def batch_duration_model(spark, base):
    """Least-squares duration model per landing job."""
    return progress.duration_model(load(spark, base, "batch_progress"))


def slow_batch_outliers(spark, base):
    """Micro-batches far slower than their job's duration model."""
    return progress.slow_batch_outliers(load(spark, base, "batch_progress"))


# --- export files and capacity ----------------------------------------------------------

def line_hygiene(spark, base):
    """Per export file: blank lines, byte-order marks, carriage returns,
    invalid lines, lines repeating the one before, and the longest line."""
    from tidewater.functions.json import is_json_text
    from tidewater.functions.text import drop_one_cr, is_blank
    from tidewater.operators.batching import previous_row

    lines = load(spark, base, "beacon_lines").select("file_name", "line_no", "value")
    paired = previous_row(lines, "line_no", ["value"], ["file_name"])
    return paired.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(F.col("value"))).alias("blank"),
        F.count_if(F.col("value").startswith("\ufeff")).alias("with_bom"),
        F.count_if(F.col("value").endswith("\r")).alias("with_cr"),
        F.count_if(~is_json_text(drop_one_cr("value"))).alias("invalid"),
        F.count_if(F.col("value") == F.col("prev_value")).alias("repeated"),
        F.max(F.length("value")).cast("bigint").alias("max_chars"))


def ingest_volume_forecast(spark, base, days: int = 7):
    """Hourly message volume per topic for the day after the data ends.

    Each hour of that day gets the mean volume of the same hour of day over
    the last ``days`` days (hours without messages count as zero), scaled by
    the ratio of the hourly volume of the last ``days`` days to that of the
    ``days`` before them, so a growing topic is planned for its growth.  Only
    time since the topic's first message counts, in the means as in the ratio."""
    msgs = messages(spark, base)
    hourly = msgs.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"))
    ends = hourly.groupBy("topic").agg(F.max("hour").alias("_last"), F.min("hour").alias("_first"))
    span = (F.unix_seconds("_last") - F.unix_seconds("_first")) / 3600 + 1
    covered = F.least(span, F.lit(24 * days))
    ends = ends.select("topic", "_last", covered.alias("_hours"), F.least(span - covered, F.lit(24 * days)).alias("_hours_before"))
    recent = (hourly.join(ends, "topic")
              .withColumn("_age_days", F.floor((F.unix_seconds("_last") - F.unix_seconds("hour")) / 86400)))
    window = recent.where(F.col("_age_days") < days)
    before = recent.where((F.col("_age_days") >= days) & (F.col("_age_days") < 2 * days))
    growth = (window.groupBy("topic").agg(F.sum("messages").alias("_now"))
              .join(before.groupBy("topic").agg(F.sum("messages").alias("_before")), "topic", "left")
              .join(ends, "topic")
              .select("topic", F.coalesce(F.try_divide(F.col("_now") / F.col("_hours"), F.try_divide(F.col("_before"), F.col("_hours_before"))),
                                          F.lit(1.0)).alias("growth")))
    # how often the hour of day lies in the covered time
    back = F.pmod(F.hour("_last") - F.hour("hour"), F.lit(24))
    profile = (window.groupBy("topic", F.hour("hour").alias("hour_of_day"))
               .agg((F.sum("messages") / F.first(F.floor((F.col("_hours") - 1 - back) / 24) + 1)).alias("_mean")))
    day = (ends.select("topic", "_last",
                       F.explode(F.sequence(F.lit(1), F.lit(24))).alias("_ahead"))
           .select("topic", (F.col("_last") + F.make_interval(hours=F.col("_ahead"))).alias("hour")))
    return (day.withColumn("hour_of_day", F.hour("hour"))
            .join(profile, ["topic", "hour_of_day"], "left").join(growth, "topic")
            .select("topic", "hour",
                    (F.coalesce(F.col("_mean"), F.lit(0.0)) * F.col("growth")).alias("forecast_messages"),
                    "growth"))


# --- producer retries and landing completeness ----------------------------------------

def producer_retry_profile(spark, base):
    """Per topic and device key: retried messages, extra copies and the longest
    delay between copies, to tune producer retry settings."""
    return offsets.retry_profile(messages(spark, base))


def landing_completeness(spark, base):
    """Per partition of beacon-raw: how much of the log the raw landing table
    holds, with missing positions, duplicate rows and orphan positions."""
    return offsets.landing_completeness(messages(spark, base, [RAW]), load(spark, base, "landed_raw"))
