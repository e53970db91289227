"""Producer delivery receipts against the archived topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]


def delivery_report(receipts: DataFrame) -> DataFrame:
    """Per topic and partition (null partitions grouped together): delivered
    offsets, their range, and failures; identical log rows count once."""
    rows = receipts.distinct()
    ok = F.col("error").isNull() & F.col("offset").isNotNull()
    return rows.groupBy("topic", "partition").agg(
        F.count_distinct(F.when(ok, F.col("offset"))).alias("delivered"),
        F.min(F.when(ok, F.col("offset"))).alias("min_offset"),
        F.max(F.when(ok, F.col("offset"))).alias("max_offset"),
        F.count_if(~ok).alias("failed"))


def delivery_reconciliation(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic: messages, those with and without a successful receipt,
    receipts pointing at no message, and failures.

    Positions identify messages (the topic layout never repeats one), so the
    topic is scanned once: its positions are joined with the distinct
    successful receipt positions in one full outer join, which yields the
    matched, unmatched and orphan counts together.  Topics present on either
    side come from outer joins of the small per-topic results."""
    good = (receipts.where(F.col("error").isNull() & F.col("partition").isNotNull()
                           & F.col("offset").isNotNull())
            .select(*POSITION).distinct().withColumn("_r", F.lit(True)))
    positions = messages.select(*POSITION).withColumn("_m", F.lit(True))
    matched = positions.join(good, POSITION, "full_outer")
    per_topic = matched.groupBy("topic").agg(
        F.count_if(F.col("_m").isNotNull()).alias("messages"),
        F.count_if(F.col("_m").isNotNull() & F.col("_r").isNotNull()).alias("receipted"),
        F.count_if(F.col("_m").isNull()).alias("orphan_receipts"))
    failures = receipts.distinct().groupBy("topic").agg(F.count_if(F.col("error").isNotNull()).alias("failures"))
    zero = F.lit(0).cast("bigint")
    return (per_topic.join(failures, "topic", "full_outer")
            .select("topic", F.coalesce("messages", zero).alias("messages"),
                    F.coalesce("receipted", zero).alias("receipted"),
                    (F.coalesce("messages", zero) - F.coalesce("receipted", zero)).alias("unreceipted"),
                    F.coalesce("orphan_receipts", zero).alias("orphan_receipts"),
                    F.coalesce("failures", zero).alias("failures")))
