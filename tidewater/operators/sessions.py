"""Activity sessions per device: messages separated by more than a gap.

A window over each device sorted by time would put a hot device (a tenth of
all messages) into one task.  Instead the rows of each device are numbered
with the distributed numbering, each row is joined to its predecessor, and
session starts are the rows more than ``gap`` after it.  The starts, numbered
among themselves, give each session its extent by two joins on unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import decode_utf8
from tidewater.operators.batching import number_in_partition
from tidewater.session import checkpointed

ORDER = ["timestamp", "topic", "partition", "offset"]


def device_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    keyed = messages.where(F.col("key").isNotNull()).select("key", *ORDER)
    rows = number_in_partition(keyed, ORDER, ["key"], "n").select("key", "n", "timestamp")
    rows = checkpointed(rows)
    before = rows.select("key", (F.col("n") + 1).alias("n"), F.col("timestamp").alias("_prev"))
    flagged = rows.join(before, ["key", "n"], "left")
    starts = flagged.where(F.col("_prev").isNull() | (F.col("timestamp") > F.col("_prev") + gap)) \
        .select("key", F.col("n").alias("start_n"), F.col("timestamp").alias("session_start"))
    starts = number_in_partition(starts, "start_n", ["key"], "s")
    following = starts.select("key", (F.col("s") - 1).alias("s"), F.col("start_n").alias("_next_n"))
    totals = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_rows"))
    extents = (starts.join(following, ["key", "s"], "left").join(totals, "key")
               .withColumn("end_n", F.coalesce(F.col("_next_n"), F.col("_rows")) - 1))
    ends = rows.select("key", F.col("n").alias("end_n"), F.col("timestamp").alias("session_end"))
    return (extents.join(ends, ["key", "end_n"])
            .select(decode_utf8("key").alias("device"), "session_start", "session_end",
                    (F.col("end_n") - F.col("start_n") + 1).alias("messages")))
