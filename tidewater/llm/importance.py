"""Documents drawn by how much their words resemble a target collection.

Every run of one or two words counts in one of a fixed number of buckets.  A bucket's
gain tells how much commoner it is in the target than in the documents, and a
document's weight is the mean gain of its runs.  A random part (Gumbel noise, the same
for the same document and seed) makes the highest scores a draw in proportion to the
weights, without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.batching import number_in_partition
from tidewater.session import configure, work_dir

from .text_arrays import text_slices
from .workers import kept

#: Letters and digits of ASCII and everything beyond it; the text is in lower case by then.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that are split into words at once; a longer text is cut between two words.
SPAN = 1 << 20
_CUT = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_FEATURES = "doc_id long, n_words long, buckets binary"


def _splitter():
    from tokenizers import PreTokenizedString, Regex, pre_tokenizers

    split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)

    def offsets(text: str) -> list[tuple[int, int]]:
        pieces = PreTokenizedString(text)
        split.pre_tokenize(pieces)
        return [span for _, span, _ in pieces.get_splits(offset_referential="original", offset_type="byte")]

    return offsets


def _spans(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SPAN:
        cut = _CUT.search(text, start + SPAN)
        if cut is None:
            break
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def word_runs(text: str, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two words in a row."""
    offsets, before, words = kept("word_splitter", _splitter), None, 0
    found = [np.zeros(0, np.uint32)]
    for part in _spans(text.encode().lower().decode()):
        raw = part.encode()
        own = [raw[a:b] for a, b in offsets(part)]
        single = [crc32(word) for word in own]
        words += len(own)
        # a checksum goes on from the one of the first word and a space
        first = single if before is None else [before, *single]
        second = own[1:] if before is None else own
        found += [np.array(single, np.uint32), np.array([crc32(word, crc32(b" ", c)) for word, c in zip(second, first)], np.uint32)]
        before = single[-1] if single else before
    return words, (np.concatenate(found) % buckets).astype("<u2")


def _features(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [word_runs(text, buckets) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array([n for n, _ in rows], pa.int64()),
                                   "buckets": pa.array([own.tobytes() for _, own in rows], pa.binary())})

    return run


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one row per bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    rows = features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    counts[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """1000 times the log of how much commoner each bucket is in the target, each
    bucket counted once more than it occurs, and rounded down."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())]


def _weighed(gains: list[int]):
    table = np.array(gains, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_py(), "<u2") for x in batch.column("buckets")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), "n_features": pa.array(map(len, own), pa.int64()),
                "weight": pa.array([int(table[x].sum()) // len(x) if len(x) else 0 for x in own], pa.int64())})

    return run


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                    seed: int = 7, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more so that they
    resemble the ``text`` column of ``target``.

    One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_features (runs of one
    and two words), weight, score, and rank (1, 2, 3, ... by falling score; null if not
    drawn).  Equal scores rank by doc_id.  Null and empty texts have no words and a
    weight of 0.  Documents that share a doc_id share their random part and are ranked
    each on its own; a null doc_id counts as one of its own and ranks first among equals.
    An empty target favours rare words; an empty table gives no rows.  Other columns
    are ignored.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("bucket numbers take 16 bits")
    spark = configure(docs.sparkSession)
    path = work_dir(spark, "importance")
    # words are split once: the counts and the weights both read the stored buckets
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_features(buckets), _FEATURES).write.parquet(path)
    features = spark.read.parquet(path)
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(_features(buckets), _FEATURES)
    gains = bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets))

    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = (features.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    eligible = F.col("n_words") >= least_words
    ranked = number_in_partition(scored.withColumn("_eligible", eligible).withColumn("_fall", -F.col("score")),
                                 ["_fall", "doc_id"], ["_eligible"], "_n")
    limit = ranked.where("_eligible").agg(F.expr(f"count(1) * {int(percent)} div 100").alias("drawn")).first()["drawn"]
    rank = F.when(F.col("_eligible") & (F.col("_n") < limit), F.col("_n") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def drawn_documents(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_draw` drew, by doc_id; documents that
    share a doc_id stay together."""
    return docs.join(draw.where("rank is not null").select("doc_id"), "doc_id", "left_semi")
