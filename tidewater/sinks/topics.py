"""Publishing messages to a topic: a live broker, or a topic archive.

Messages keep their key and value bytes.  A keyed message goes to the
partition chosen by a hash of its key, so all messages of one key share a
partition and keep their source order there; keyless messages are spread by
their source position.  With a broker, Spark's Kafka sink assigns offsets.
For an archive, offsets are assigned per target partition in source order by
the distributed numbering, so a hot key's partition is still numbered by many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.batching import number_in_partition
from tidewater.sources.topics import MESSAGE_COLUMNS


def to_broker(messages: DataFrame, topic: str, bootstrap_servers: str) -> None:
    """Publish key and value to ``topic`` with Spark's Kafka sink (at-least-once)."""
    (messages.select("key", "value", F.lit(topic).alias("topic"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def assign_partitions(messages: DataFrame, topic: str, partitions: int,
                      order: list[str] | None = None) -> DataFrame:
    """Target topic rows: partition by key hash (or source position when keyless),
    offsets 0.. per target partition in source order (``order``, by default
    the source partition and offset)."""
    order = order or ["partition", "offset"]
    by_key = F.pmod(F.xxhash64("key"), F.lit(partitions))
    by_position = F.pmod(F.xxhash64(*order), F.lit(partitions))
    target = messages.select(
        "key", "value",
        F.when(F.col("key").isNotNull(), by_key).otherwise(by_position).cast("int").alias("_tp"),
        *[F.col(c).alias(f"_s{i}") for i, c in enumerate(order)],
        "timestamp")
    numbered = number_in_partition(target, [f"_s{i}" for i in range(len(order))], ["_tp"], "_to")
    return numbered.select("key", "value", F.lit(topic).alias("topic"),
                           F.col("_tp").alias("partition"), F.col("_to").alias("offset"),
                           "timestamp", F.lit(0).alias("timestampType")).select(*MESSAGE_COLUMNS)


def to_archive(messages: DataFrame, topic: str, path: str, partitions: int,
               order: list[str] | None = None) -> None:
    """Append ``messages`` to the archive at ``path`` as topic ``topic``."""
    (assign_partitions(messages, topic, partitions, order)
     .write.mode("append").parquet(path))
