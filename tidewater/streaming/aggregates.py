"""Stateful streaming operators: windowed counts, de-duplication, count batches.

All of them run on a stream of topic rows, keep their state in the query's
checkpoint, and give the same final result however the input is cut into
micro-batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def minute_counts(stream: DataFrame) -> DataFrame:
    """Messages, keyed messages and distinct keys per topic and UTC minute of
    message time, as an update-mode aggregate: no watermark, so a late message
    still updates its minute.  The distinct keys of a minute are the state."""
    return (stream.groupBy("topic", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("key").alias("keyed"),
                 F.size(F.collect_set(F.hex("key"))).cast("bigint").alias("distinct_keys"))
            .select("topic", F.col("w.start").alias("window_start"), "messages", "keyed",
                    "distinct_keys"))


def hourly_devices(records_stream: DataFrame) -> DataFrame:
    """Records and exact distinct device_id per topic and UTC hour of event time.
    Expects columns topic, event_time and device_id."""
    return (records_stream.groupBy("topic", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.size(F.collect_set("device_id")).cast("bigint").alias("devices")))


def event_time_windows(records_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Records per topic and one-minute event-time window, emitted once the
    watermark (greatest event time seen minus ``delay``) has passed the window;
    records arriving after their window closed are dropped."""
    return (records_stream.withWatermark("event_time", delay)
            .groupBy("topic", F.window("event_time", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("topic", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "records"))


def first_seen(records_stream: DataFrame, key: str = "event_id") -> DataFrame:
    """Pass each ``key`` on only the first time it is seen; the seen keys are
    checkpointed state, so a restart does not let them through again."""
    return records_stream.dropDuplicates([key])


POSITION_OUT = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                           StructField("offset", LongType()), StructField("batch_no", LongType()),
                           StructField("position", IntegerType())])
COUNTER = StructType([StructField("seen", LongType())])


def count_positions(stream: DataFrame, size: int, carry: list[str] | None = None) -> DataFrame:
    """Exact count batches on a stream: per topic partition a counter of the
    messages seen so far is the only state.  Each micro-batch's messages of a
    partition are numbered on from the counter in offset order, so gaps in
    offsets never shift numbers and batches may span micro-batches.  Offsets
    must arrive in increasing order per partition, as a broker delivers them.
    ``carry`` names string columns passed through to the output.
    """
    carry = carry or []
    out_schema = StructType(POSITION_OUT.fields + [StructField(c, StringType()) for c in carry])

    def number(key, frames, state):
        seen = state.get[0] if state.exists else 0
        pdf = pd.concat(list(frames), ignore_index=True).sort_values("offset", kind="stable")
        n = seen + np.arange(len(pdf), dtype=np.int64)
        state.update((seen + len(pdf),))
        yield pd.DataFrame({"topic": pdf["topic"].values, "partition": pdf["partition"].values,
                            "offset": pdf["offset"].values, "batch_no": n // size,
                            "position": (n % size).astype(np.int32),
                            **{c: pdf[c].values for c in carry}})

    return (stream.select("topic", "partition", "offset", *carry)
            .groupBy("topic", "partition")
            .applyInPandasWithState(number, out_schema, COUNTER, "append",
                                    GroupStateTimeout.NoTimeout))
