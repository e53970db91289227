"""Files of token ids in document order, range coded in checksummed blocks.

A token file is Parquet, so that Spark commits it whole or not at all on any
store.  Each row is a segment: the ids of some thousand consecutive documents,
coded in blocks of 2,048 ids that decode alone and carry a checksum each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import configure

from .range_coder import decode_blocks, encode_blocks
from .text_arrays import text_slices
from .token_ids import encode_texts

#: A segment ends once it holds so many ids (16 MB in memory).
SEGMENT_IDS = 1 << 23

_SEGMENT = ("shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, "
            "words_per_block binary, checksums binary, size_slots binary, words binary")
_DOCUMENT = "shard int, segment int, doc_id long, before long, n_tokens long, ids binary"


def _segment(number: int, keys: list, ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    words, used, slots = encode_blocks(flat)
    ends = np.cumsum(used)
    sums = [zlib.crc32(words[end - n: end].tobytes()) for end, n in zip(ends, used)]
    row = {"shard": TaskContext.get().partitionId(), "segment": number, "n_ids": len(flat),
           "doc_ids": [key for part in keys for key in part], "lengths": np.concatenate(lengths).tolist(),
           "words_per_block": used.astype("<u2").tobytes(), "checksums": np.array(sums, "<u4").tobytes(),
           "size_slots": slots.astype("<u2").tobytes(), "words": words.astype("<u4").tobytes()}
    kinds = {"shard": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(),
             "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
    return pa.record_batch({name: pa.array([value], kinds.get(name, pa.binary())) for name, value in row.items()})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every whole ``text`` (null: empty), each closed by ``end_id``,
    in ascending ``doc_id`` order, nulls first.

    Documents that share a doc_id all stay, in the order of their texts' hashes.
    An empty table gives files without segments.  Other columns are ignored.
    """
    configure(docs.sparkSession)
    order = ["doc_id", "_tie"]
    ranged = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, lengths, held, number = [], [], [], 0, 0
        for batch in text_slices(batches):
            found, offsets = encode_texts(tokenizer, batch.column("text"), end_id)
            keys.append(batch.column("doc_id").to_pylist())
            ids.append(found)
            lengths.append(np.diff(offsets))
            held += len(found)
            if held >= SEGMENT_IDS:
                yield _segment(number, keys, ids, lengths)
                keys, ids, lengths, held, number = [], [], [], 0, number + 1
        if keys:
            yield _segment(number, keys, ids, lengths)

    ranged.mapInArrow(run, _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, used = np.frombuffer(row["words"], "<u4"), np.frombuffer(row["words_per_block"], "<u2").astype(np.int64)
            sums = np.frombuffer(row["checksums"], "<u4")
            for block, (end, n) in enumerate(zip(np.cumsum(used), used)):
                if zlib.crc32(words[end - n: end].tobytes()) != sums[block]:
                    raise ValueError(f"checksum of block {block} in segment {row['shard']}/{row['segment']} is wrong")
            slots = np.frombuffer(row["size_slots"], "<u2").reshape(-1, 17)
            ids = decode_blocks(words, used, slots, row["n_ids"]).astype("<u4")
            ends = np.cumsum(np.array(row["lengths"], np.int64))
            starts = np.concatenate([[0], ends[:-1]])
            for first in range(0, len(ends), 1000):  # not all at once as 32-bit ids
                part = slice(first, first + 1000)
                own = [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]
                yield pa.record_batch({
                    "shard": pa.array([row["shard"]] * len(own), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(own), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"][part], pa.int64()), "before": starts[part],
                    "n_tokens": ends[part] - starts[part], "ids": pa.array(own, pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files at ``path``: doc_id, start (ids of all documents
    before it), n_tokens and ids (binary, little-endian unsigned 32-bit).

    A block whose checksum is wrong fails the read.
    """
    files = configure(spark).read.schema(_SEGMENT).parquet(path)
    # one small row per segment, of millions of ids each
    earlier = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    return (files.mapInArrow(_documents, _DOCUMENT).join(F.broadcast(bases), ["shard", "segment"])
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"))
