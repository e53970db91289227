"""Reading topics: from a live broker, or from an archive of message rows.

Both give DataFrames in the standard topic row layout, so every transform in
the library works on either, as a batch or as a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def broker_options(bootstrap_servers: str, topics: Iterable[str], group_prefix: str) -> dict:
    """Options for Spark's Kafka source: subscribe to ``topics`` from the
    earliest offsets.  A checkpointed query resumes from its own offsets, so
    ``earliest`` applies only to its first start."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "groupIdPrefix": group_prefix,
        "failOnDataLoss": "true",
    }


def read_broker(spark: SparkSession, options: dict, stream: bool = True) -> DataFrame:
    """Topic rows from a live broker (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)


def read_archive(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Archived topic rows (Parquet in the topic layout) as a batch DataFrame,
    optionally limited to some topics; the filter reaches the Parquet scan."""
    from tidewater.sources.tables import spread

    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return spread(df)


def stream_archive(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                   files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Archived topic rows as a stream: each new file in ``path`` is read once,
    oldest first, at most ``files_per_trigger`` files or about ``bytes_per_trigger``
    per micro-batch, or all there are."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    df = reader.parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_range(messages: DataFrame, start, end) -> DataFrame:
    """Replay a time range the way a broker's offsets-for-times lookup does.

    Per partition the range runs from the first offset whose timestamp is at
    or after ``start`` up to, not including, the first offset whose timestamp
    is at or after ``end`` (open-ended when there is none).  Every message in
    between is returned even when its own timestamp lies outside the range,
    because timestamps need not grow with offsets.
    """
    start, end = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    bounds = (messages.groupBy("topic", "partition")
              .agg(F.min(F.when(F.col("timestamp") >= start, F.col("offset"))).alias("_from"),
                   F.min(F.when(F.col("timestamp") >= end, F.col("offset"))).alias("_to"))
              .where(F.col("_from").isNotNull()))
    joined = messages.join(bounds, ["topic", "partition"])
    return (joined.where((F.col("offset") >= F.col("_from"))
                         & (F.col("_to").isNull() | (F.col("offset") < F.col("_to"))))
            .select("topic", "partition", "offset", "timestamp", "value"))
