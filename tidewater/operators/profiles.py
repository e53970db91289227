"""Profiles of topics: sizes, skew, hot keys, and approximate summaries.

Every job here is a grouped aggregate with partial (map-side) aggregation, so
a hot key or partition is pre-aggregated in every task before the shuffle.
Per-topic totals are tiny tables joined back to the per-key rows; Spark's
adaptive execution broadcasts them only after measuring their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators.records import lag_seconds, with_event_time


def message_size_profile(messages: DataFrame) -> DataFrame:
    size = F.octet_length("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(size == 0).alias("empty"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.try_divide(F.sum(size), F.count("value")).cast("double").alias("mean_bytes"))


def partition_skew(messages: DataFrame) -> DataFrame:
    per_partition = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))
    # One row per partition: the window sees a handful of rows per topic.
    topic = Window.partitionBy("topic")
    return per_partition.select(
        "topic", "partition", "messages", "bytes",
        (F.col("messages") / F.sum("messages").over(topic)).alias("share"),
        (F.col("messages") / F.avg("messages").over(topic)).alias("ratio_to_mean"))


def key_counts(messages: DataFrame) -> DataFrame:
    """Messages per (topic, key bytes) over keyed messages."""
    return (messages.where(F.col("key").isNotNull())
            .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages")))


def top_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest keys per topic, ties at the boundary kept.

    Rank is 1 + the number of keys with more messages.  Ranking needs only the
    distinct message counts per topic, a short list, so the per-key table is
    never sorted as a whole: the k-th largest count per topic is found from the
    distinct counts and joined back."""
    counts = key_counts(messages)
    levels = counts.groupBy("topic", "messages").agg(F.count(F.lit(1)).alias("_keys"))
    ordered = Window.partitionBy("topic").orderBy(F.desc("messages"))
    levels = levels.withColumn(
        "rank", (F.coalesce(F.sum("_keys").over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)) + 1).cast("int")).where(F.col("rank") <= k)
    return (counts.join(levels.select("topic", "messages", "rank"), ["topic", "messages"])
            .select("topic", decode_utf8("key").alias("key"), "messages", "rank"))


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed messages.

    Counts are exact (a grouped count with map-side combining) and therefore
    well inside any error bound for approximate counts."""
    counts = key_counts(messages)
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("_n"))
    return (counts.join(totals, "topic")
            .where(F.col("messages") >= F.col("_n") * share)
            .select("topic", decode_utf8("key").alias("key"),
                    F.col("messages").cast("double").alias("approx_messages")))


def hourly_devices(messages: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Messages and distinct keys per topic and UTC hour.

    By default the distinct count is exact: keys are first reduced to one row
    per (topic, hour, key) with map-side combining, then counted, so the
    shuffle carries distinct triples rather than messages.  With
    ``exact=False`` a HyperLogLog++ sketch per group (a few kilobytes, a
    deterministic estimate) replaces the second step; it can miss small
    counts by one or two."""
    keyed = messages.where(F.col("key").isNotNull()).withColumn(
        "hour", F.date_trunc("hour", "timestamp"))
    if not exact:
        return (keyed.groupBy("topic", "hour")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.approx_count_distinct(F.hex("key"), rsd).cast("double").alias("approx_devices")))
    per_key = keyed.groupBy("topic", "hour", "key").agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy("topic", "hour")
            .agg(F.sum("_n").alias("messages"), F.count(F.lit(1)).cast("double").alias("approx_devices")))


def size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of body size per topic.

    ``percentile_approx`` returns sizes that occur, with rank error at most
    1/accuracy of the count."""
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (messages.where(F.col("value").isNotNull()).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"),
                 F.max(size).cast("bigint").alias("max_bytes"))
            .select("topic", "messages", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"), "max_bytes"))


def event_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of message time minus event time, in seconds."""
    lags = with_event_time(messages).select(
        "topic", lag_seconds(F.col("timestamp"), F.col("event_time")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99, 0.999], accuracy)
    return (lags.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("topic", "records", *[F.col("_q")[i].alias(n)
                                          for i, n in enumerate(["p50", "p95", "p99", "p999"])]))
