"""Offsets, consumer positions, landing gaps and de-duplication.

Jobs that compare neighbouring rows (gaps between offsets, commits that move
backwards) number the rows of each partition with the distributed numbering
of ``tidewater.operators.batching`` and join each row to its predecessor, so
a hot partition is spread over many tasks instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators.batching import number_in_partition, previous_row

POSITION = ["topic", "partition", "offset"]


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    paired = previous_row(offsets, "offset", ["offset"])
    return (paired.where(F.col("offset") - F.col("prev_offset") > 1)
            .select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the one committed just before them, in
    (committed_at, committed_offset) order per group partition."""
    group = ["group_id", "topic", "partition"]
    distinct = commits.select(*group, "committed_at", "committed_offset").distinct()
    paired = previous_row(distinct, ["committed_at", "committed_offset"], ["committed_offset"], group)
    return (paired.where(F.col("committed_offset") < F.col("prev_committed_offset"))
            .select(*group, "committed_at",
                    F.col("prev_committed_offset").alias("previous_offset"), "committed_offset"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each group resumes per partition, and how much it has left to read.

    The resume points (one per group partition, a small table) are merged
    into the partition's offsets as marker rows that sort before a message at
    the same offset.  Numbering the merged rows tells how many rows precede
    each marker; subtracting the markers before it (a window over the small
    marker table) leaves the messages below the resume offset.  No message is
    paired with a group.
    """
    group = ["group_id", "topic", "partition"]
    latest = (commits.groupBy(*group)
              .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
                   .alias("resume_offset")))
    logs = (messages.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end"), F.count(F.lit(1)).alias("_messages")))
    markers = latest.select("topic", "partition", F.col("resume_offset").alias("_at"),
                            F.lit(0).alias("_kind"), "group_id")
    merged = markers.unionByName(messages.select("topic", "partition", F.col("offset").alias("_at"),
                                                 F.lit(1).alias("_kind"),
                                                 F.lit(None).cast("string").alias("group_id")))
    numbered = number_in_partition(merged, ["_at", "_kind", "group_id"], name="_n")
    marker_order = Window.partitionBy("topic", "partition").orderBy("_at", "group_id")
    below = (numbered.where(F.col("_kind") == 0)
             .withColumn("_markers_before", F.row_number().over(marker_order) - 1)
             .select(*group, (F.col("_n") - F.col("_markers_before")).alias("_below")))
    return (latest.join(logs, ["topic", "partition"], "left")
            .join(below, group, "left")
            .select(*group, "resume_offset", "log_end",
                    F.when(F.col("log_end").isNotNull(),
                           F.greatest(F.col("log_end") - F.col("resume_offset"), F.lit(0))).alias("offset_lag"),
                    F.coalesce(F.col("_messages") - F.col("_below"), F.lit(0)).alias("message_lag")))


def unlanded(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Messages whose position the landing table does not hold."""
    held = landed.select(*POSITION)
    return (messages.join(held, POSITION, "left_anti")
            .select("partition", "offset", decode_utf8("value").alias("value")))


def dedupe_landed(landed: DataFrame) -> DataFrame:
    """One row per source position: the latest landing, then the greatest batch,
    then the greatest value (null lowest)."""
    best = F.max_by(F.struct("value", "batch_id", "landed_at"),
                    F.struct("landed_at", "batch_id", F.col("value").isNotNull(), "value"))
    return (landed.groupBy(*POSITION).agg(best.alias("_b"))
            .select(*POSITION, "_b.value", "_b.batch_id", "_b.landed_at"))


def merge_into_landed(landed: DataFrame, messages: DataFrame, run_time) -> DataFrame:
    """The landing table after an upsert of ``messages``: landed positions keep
    their stored row, new positions get the next batch number and ``run_time``."""
    kept = dedupe_landed(landed)
    # One scalar for the whole run: the batch number the new rows land under.
    next_batch = landed.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    new = (messages.join(landed.select(*POSITION), POSITION, "left_anti")
           .select(*POSITION, decode_utf8("value").alias("value"),
                   F.lit(next_batch).cast("bigint").alias("batch_id"),
                   F.lit(run_time).cast("timestamp").alias("landed_at")))
    return kept.unionByName(new)


def dedupe_retries(messages: DataFrame) -> DataFrame:
    """Producer retries collapsed: one row per (topic, key, value) with its
    first position and copy count; null values stay one row each."""
    first = F.min_by(F.struct("partition", "offset"), F.struct("partition", "offset"))
    groups = (messages.where(F.col("value").isNotNull())
              .groupBy("topic", "key", "value")
              .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
              .select("topic", "_f.partition", "_f.offset", "key", "value", "copies"))
    tombstones = (messages.where(F.col("value").isNull())
                  .select("topic", "partition", "offset", "key", "value",
                          F.lit(1).cast("bigint").alias("copies")))
    return groups.unionByName(tombstones)


def retry_profile(messages: DataFrame) -> DataFrame:
    """Per topic and device key: messages the producer sent more than once
    (same key and value bytes), the extra copies, and the longest time between
    a message's first and last copy.  Keyless messages form one group."""
    copies = (messages.where(F.col("value").isNotNull())
              .groupBy("topic", "key", "value")
              .agg(F.count(F.lit(1)).alias("_copies"),
                   ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp")))
                    / F.lit(1_000_000.0)).alias("_delay"))
              .where(F.col("_copies") > 1))
    return (copies.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("retried_messages"),
                 F.sum(F.col("_copies") - 1).alias("extra_copies"),
                 F.max("_delay").alias("max_retry_delay_seconds"))
            .select("topic", decode_utf8("key").alias("key"), "retried_messages", "extra_copies",
                    "max_retry_delay_seconds"))


def landing_completeness(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per topic partition of the log: messages, positions the landing table
    holds, positions still missing, landed rows beyond one per position, and
    landed positions the log does not have.  One full outer join of distinct
    positions gives all counts."""
    log = messages.select(*POSITION).withColumn("_in_log", F.lit(True))
    held = (landed.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("_rows")))
    both = log.join(held, POSITION, "full_outer")
    per_partition = both.groupBy("topic", "partition").agg(
        F.count_if(F.col("_in_log").isNotNull()).alias("log_messages"),
        F.count_if(F.col("_in_log").isNotNull() & F.col("_rows").isNotNull()).alias("landed_positions"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("_in_log").isNull()).alias("orphan_positions"))
    return per_partition.select(
        "topic", "partition", "log_messages", "landed_positions",
        (F.col("log_messages") - F.col("landed_positions")).alias("missing"),
        "duplicate_rows", "orphan_positions",
        F.try_divide(F.col("landed_positions"), F.col("log_messages")).alias("landed_fraction"))
