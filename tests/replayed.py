"""A small topic table as a stream of several micro-batches."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.session import configure, work_dir
from tidewater.sources import topics


def replay(spark, messages, segments=3):
    """A work folder, and a stream with one offset range of all partitions per micro-batch."""
    work = work_dir(configure(spark), "test_stream")
    own = Window.partitionBy("topic", "partition")
    low, high = F.min("offset").over(own), F.max("offset").over(own)
    ranges = messages.withColumn("_range", F.floor((F.col("offset") - low) * segments / (high - low + 1)))
    for n in range(segments):
        (ranges.where(F.col("_range") == n).drop("_range").coalesce(1)
         .write.parquet(f"{work}/archive/{n}"))
    return work, topics.stream_archive(spark, f"{work}/archive/*/*.parquet", files_per_trigger=1)


def counted(stream):
    """The stream, and a counter of the rows that pass each time it is read."""
    passed = stream.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    return stream.mapInArrow(count, stream.schema), passed
