"""Count batches: numbering each partition's log and cutting it into batches.

Numbering messages 0, 1, 2, ... by offset inside a topic partition looks like
a window ``row_number()``, but that would sort a whole topic partition in one
task, and one hot partition can hold a third of the topic.  Instead the log is
range-partitioned on (topic, partition, offset), so a big partition is spread
over many consecutive tasks.  Each task counts its rows per topic partition (a
table of tasks x partitions), a running sum over that small table gives every
task its first number, and rows number themselves from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpointed

GROUP = ["topic", "partition"]


def number_in_partition(messages: DataFrame, order: str | list[str] = "offset",
                        group: list[str] | None = None, name: str = "n") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group by ``order``.

    Rows should be unique in (group, order); ties get distinct numbers in an
    unspecified order.  The ranged, tagged rows are checkpointed to the shared
    checkpoint folder so that the counts and the rows they number come from
    one materialisation, also after a lost executor.
    """
    group = group or GROUP
    order = [order] if isinstance(order, str) else list(order)
    keys = [*group, *order]
    tagged = (messages.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    chunks = (tagged.groupBy("_task", *group)
              .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first_row")))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = tagged.join(chunks, ["_task", *group])
    return (numbered.withColumn(name, F.col("_base") + F.col("_row") - F.col("_first_row"))
            .drop("_task", "_row", "_rows", "_first_row", "_base"))


def batch_of(n_col: str, size: int):
    return F.floor(F.col(n_col) / F.lit(size)).cast("bigint")


def with_batches(messages: DataFrame, size: int) -> DataFrame:
    """Add ``batch_no`` (position div ``size``) and ``position`` (mod ``size``)."""
    numbered = number_in_partition(messages)
    return (numbered.withColumn("batch_no", batch_of("n", size))
            .withColumn("position", F.pmod(F.col("n"), F.lit(size)).cast("int"))
            .drop("n"))


def summarize_batches(batched: DataFrame, *keep: str) -> DataFrame:
    """One row per (topic, partition, batch_no): rows, first and last offset."""
    return (batched.groupBy("topic", "partition", "batch_no", *keep)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def count_batches(messages: DataFrame, size: int, include_tail: bool = True) -> DataFrame:
    """Batches of ``size`` messages per partition in offset order.

    With ``include_tail`` the last, partial batch is emitted too; without it
    only complete batches are, as a writer that flushes on a full buffer and
    never on close would leave them."""
    batches = summarize_batches(with_batches(messages.select("topic", "partition", "offset"), size))
    if not include_tail:
        batches = batches.where(F.col("rows") == size)
    return batches


def survivors(batched: DataFrame, slots: int) -> DataFrame:
    """Keep the newest ``slots`` batches per partition and add their ``slot``.

    The newest batch number per partition is a small aggregate joined back,
    so survival needs no window over the rows."""
    newest = batched.groupBy(*GROUP).agg(F.max("batch_no").alias("_newest"))
    return (batched.join(newest, GROUP)
            .where(F.col("batch_no") > F.col("_newest") - slots)
            .withColumn("slot", F.pmod(F.col("batch_no"), F.lit(slots)).cast("int"))
            .drop("_newest"))


def ring_retention(messages: DataFrame, size: int, slots: int) -> DataFrame:
    """Batches that survive in a ring of ``slots`` slots per partition."""
    batches = summarize_batches(with_batches(messages.select("topic", "partition", "offset"), size))
    return survivors(batches, slots).select("topic", "partition", "batch_no", "slot", "rows",
                                            "first_offset", "last_offset")


def in_batches(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """The messages that lie in ``batches`` of a ring, with their ``batch_no`` and ``slot``.

    Only positions need to be numbered for that: a message finds its batch among the first
    offsets of its partition's batches.  Those are as many as the ring has slots at most, so
    every task gets them all and no message is moved to its partition's task."""
    starts = batches.groupBy(*GROUP).agg(F.array_sort(F.collect_list(F.struct("first_offset", "batch_no", "slot"))).alias("_starts"))
    own = F.try_element_at(F.filter("_starts", lambda s: s["first_offset"] <= F.col("offset")), F.lit(-1))
    return (messages.join(F.broadcast(starts), GROUP).withColumn("_own", own).where("_own is not null")
            .select(*messages.columns, "_own.batch_no", "_own.slot"))


def previous_row(df: DataFrame, order: str | list[str], carry: list[str],
                 group: list[str] | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the row just
    before, by ``order`` within ``group`` (null on a group's first row).

    Rows are numbered with :func:`number_in_partition` and joined to their
    predecessor on (group, number), a join on a unique key that spreads evenly
    however large one group is.
    """
    group = group or GROUP
    numbered = number_in_partition(df, order, group, "_n")
    before = numbered.select(*group, (F.col("_n") + 1).alias("_n"),
                             *[F.col(c).alias(f"prev_{c}") for c in carry])
    return numbered.join(before, [*group, "_n"], "left").drop("_n")
