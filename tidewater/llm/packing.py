"""Packing token streams into full windows that follow target proportions.

Every source is a queue of document pieces.  Deficit round-robin serves them:
in each round a source may start pieces for its share of one window, and what a
piece takes beyond that is carried as a deficit into the next rounds.  A piece's
round therefore follows from its place in the queue alone, so no task has to play
the rounds one after the other: running totals over small tables of counts place
every piece, and tasks fill windows for ranges of rounds on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import configure, work_dir

from .pieces import spread
from .text_arrays import text_slices
from .token_ids import encode_texts

WINDOW = 4096
#: Documents are served in pieces of at most so many tokens.
PIECE = 1024
#: Rounds, of about a window each, that one group of rows holds.
ROUNDS_PER_GROUP = 128

_PIECES = ("doc_id long, source string, start long, length int, doc_tokens long, "
           "task int, queued long, ids binary")
_PACKED = ("doc_id long, source string, start long, length long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")


def _cut(tokenizer: str, end_id: int, piece: int):
    """Tokenises texts and numbers each source's tokens within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, queued = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            ids, offsets = encode_texts(tokenizer, batch.column("text"), end_id)
            total = np.diff(offsets)
            count = -(-total // piece)
            doc = np.repeat(np.arange(len(total)), count)
            start = spread(np.zeros(len(total), np.int64), count) * piece
            length = np.minimum(total[doc] - start, piece)
            at = offsets[doc] + start
            before = np.zeros(len(total), np.int64)
            for n, (source, size) in enumerate(zip(batch.column("source").to_pylist(), total.tolist())):
                before[n] = queued.get(source, 0)
                queued[source] = int(before[n]) + size
            raw = ids.astype("<u2").tobytes()
            own = [raw[2 * a: 2 * (a + n)] for a, n in zip(at.tolist(), length.tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "source": batch.column("source").take(pa.array(doc)),
                "start": start, "length": length.astype(np.int32), "doc_tokens": total[doc],
                "task": np.full(len(doc), task, np.int32), "queued": before[doc] + start, "ids": pa.array(own, pa.binary())})

    return run


def _fill(window: int):
    """Lays the pieces of each group end to end from its first position, cut at windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, place = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, length = batch.column("group").to_numpy(), batch.column("length").to_numpy().astype(np.int64)
            base = batch.column("base").to_numpy()
            first = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            before = np.cumsum(length) - length
            begin = base[first] - before[first]
            if groups[0] == group:
                begin[0] = place
            at = before + np.repeat(begin, np.diff(first, append=len(groups)))
            group, place = groups[-1], int(at[-1] + length[-1])
            parts = (at + length - 1) // window - at // window + 1
            row = np.repeat(np.arange(len(at)), parts)
            number = at[row] // window + spread(np.zeros(len(at), np.int64), parts)
            low = np.maximum(at[row], number * window)
            high = np.minimum(at[row] + length[row], (number + 1) * window)
            skip = low - at[row]
            ids = batch.column("ids").to_pylist()
            own = [np.frombuffer(ids[r], "<u2")[a: a + n].astype("<u4").tobytes()
                   for r, a, n in zip(row.tolist(), skip.tolist(), (high - low).tolist())]
            rows = pa.array(row)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(rows), "source": batch.column("source").take(rows),
                "start": batch.column("start").to_numpy()[row] + skip, "length": high - low,
                "doc_tokens": batch.column("doc_tokens").take(rows), "sequence_id": number,
                "offset": low - number * window, "ids": pa.array(own, pa.binary())})

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int, weights: dict[str, float] | None = None,
         window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """Pack the ids of every whole ``text`` (null: empty), each closed by ``end_id``,
    into sequences of ``window`` ids; only the last sequence can be shorter.

    ``weights`` gives sources their target share of tokens (sources without one
    weigh 1); by default a source's share is that of its tokens, so that all
    queues end together.  After any number of windows a source is within two
    pieces of its share, until queues run dry and the others go on.  A null source
    is a queue of its own.  Returns a row for each piece: doc_id, source, start,
    length, doc_tokens, sequence_id, offset and ids (little-endian unsigned 32-bit).
    Repeated rows are packed as often as they come; an empty table gives no rows.
    """
    spark = configure(docs.sparkSession)
    folder = work_dir(spark, "packing")
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
     .mapInArrow(_cut(tokenizer, end_id, piece), _PIECES).write.parquet(folder))
    pieces = spark.read.schema(_PIECES).parquet(folder)

    # where each task's part of a source's queue begins: a row per task and source
    counts = pieces.groupBy("source", "task").agg(F.sum("length").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("tokens").over(Window.partitionBy("source")).cast("double")
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        share = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(1.0)).cast("double")
    counts = counts.select(F.col("source").alias("queue"), F.col("task").alias("part"), "tokens", share.alias("share"),
                           F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead"))
    totals = counts.groupBy("queue").agg(F.first("share").alias("share")).agg(F.sum("share").alias("all"))
    queues = (counts.crossJoin(totals)  # one row on the right
              .select("queue", "part", "ahead", (window * F.col("share") / F.col("all")).alias("quantum")))
    placed = (pieces.join(queues, pieces["source"].eqNullSafe(queues["queue"]) & (pieces["task"] == queues["part"]))
              .withColumn("place", F.col("ahead") + F.col("queued"))
              .withColumn("round", F.floor(F.col("place") / F.col("quantum")))
              .withColumn("group", F.floor(F.col("round") / ROUNDS_PER_GROUP)))

    groups = placed.groupBy("group").agg(F.sum("length").alias("tokens"))
    # one row for about half a million tokens
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("group", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return (placed.join(groups, "group").repartition("group")
            .sortWithinPartitions("group", "round", "source", "place")
            .select("group", "base", "doc_id", "source", "start", "length", "doc_tokens", "ids")
            .mapInArrow(_fill(window), _PACKED))
