"""A bigram language model with deleted interpolation, for corpora of any size.

The probability of a word mixes the maximum-likelihood estimates given the word before
it and without context, a share for words never seen, and an add-0.1 estimate.  The
mixture weights depend on how often the context was seen; expectation-maximisation
learns them on counts from which the token itself has been deleted.

No task holds the counts of the corpus.  Every chunk of documents sends its distinct
words and word pairs, as hashes with counts, to shards that add them up and send the
sums back to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import configure, shuffles_freed, work_dir

from .pieces import spread
from .text_arrays import flat_bytes, lower_ascii, mix, span_hashes, text_slices, word_spans

#: Text bytes of a chunk, which bound what a task holds.
CHUNK_BYTES = 1 << 24
#: Tokens of a row of counts, about; a longer text has a row of its own.
PART_TOKENS = 1 << 18
#: Shards of the counts, at least; there are never fewer than chunks, so that both grow alike.
SHARDS = 256
END = np.uint64(0x5DEECE66D)  # stands for the hash of the end of a text
#: Contexts are told apart by the order of magnitude of their counts, up to 2 ** 23.
BUCKETS = 24

_CHUNK = "chunk long, doc_ids array<long>, held_out array<boolean>, lengths binary, places binary, words binary"
_COUNTS = "chunk long, shard int, keys binary, counts binary"
_SUMS = "chunk long, shard int, counts binary"
_SEEN = "doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, pairs binary"


def _pack(values: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, which compresses well when most are small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], places


def _pairs(words: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it (the end of a text, for the first)."""
    tokens = words[places]
    pairs = np.roll(tokens, 1)
    pairs[np.cumsum(lengths) - lengths] = END
    for at in range(0, len(pairs), PART_TOKENS):
        part = slice(at, at + PART_TOKENS)
        pairs[part] = mix(pairs[part] * np.uint64(3) + tokens[part]) | np.uint64(1)
    return pairs


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def chunk() -> pa.RecordBatch:
        words, places = _numbered(np.concatenate([x[2] for x in held]))
        order = np.argsort(-np.bincount(places), kind="stable")  # frequent words get small places
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        row = {"chunk": pa.array([task << 32 | number]), "doc_ids": pa.array([[y for x in held for y in x[0]]], pa.list_(pa.int64())),
               "held_out": pa.array([[y for x in held for y in x[1]]], pa.list_(pa.bool_()))}
        for name, value in (("lengths", _pack(np.concatenate([x[3] for x in held]))), ("places", _pack(rank[places])), ("words", words[order].tobytes())):
            row[name] = pa.array([value], pa.binary())
        return pa.record_batch(row)

    for batch in text_slices(batches):
        data, offsets = flat_bytes(batch.column("text"))
        lower = lower_ascii(data)
        starts, stops, text = word_spans(lower, offsets)
        lengths = np.bincount(text, minlength=batch.num_rows) + 1
        tokens = np.full(int(lengths.sum()), END)
        inside = np.ones(len(tokens), bool)
        inside[np.cumsum(lengths) - 1] = False
        tokens[inside] = span_hashes(lower, starts, stops) | np.uint64(1)
        held.append((batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), tokens, lengths))
        size += len(data)
        if size >= CHUNK_BYTES:
            yield chunk()
            held, size, number = [], 0, number + 1
    if held:
        yield chunk()


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _unpack(row["lengths"]).astype(np.int64), _unpack(row["places"]), np.frombuffer(row["words"], np.uint64)


def _planes(keys: np.ndarray) -> bytes:
    """The seven high bytes of sorted keys, byte by byte, which compresses well."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :0:-1].T.tobytes()


def _counted(row: dict) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """The distinct words of a chunk and its distinct pairs, both in order, and how
    often the model learns from each."""
    lengths, places, words = _read(row)
    taught = np.repeat(~np.array(row["held_out"], bool), lengths)
    order = np.argsort(words)
    number = np.bincount(places[taught], minlength=len(words))[order]
    pairs = _pairs(words, places, lengths)
    pairs ^= ~taught  # the last bit, set in all pairs, tells which occurrences count
    pairs.sort()
    first = np.flatnonzero(np.diff(pairs >> np.uint64(1), prepend=np.uint64(0)))
    return (words[order], number), (pairs[first] | np.uint64(1), np.add.reduceat(pairs & np.uint64(1), first))


def _send(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    room = np.uint64(64 - (shards - 1).bit_length())
    for batch in batches:
        for row in batch.to_pylist():
            for n, (own, number) in enumerate(_counted(row)):  # words and pairs are counted apart
                edges = np.searchsorted(own >> room, np.arange(shards + 1, dtype=np.uint64))
                for shard, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        yield pa.record_batch({"chunk": pa.array([row["chunk"]]), "shard": pa.array([2 * shard + n], pa.int32()),
                                               "keys": pa.array([_planes(own[a:b])], pa.binary()), "counts": pa.array([_pack(number[a:b])], pa.binary())})


def _add_up(shard: pa.Table) -> pa.Table:
    """The sums over all chunks for the keys of each, and a row (chunk -1) with the
    totals: tokens, distinct keys and keys seen once."""
    keys = [np.frombuffer(x.as_py(), np.uint8).reshape(7, -1) for x in shard.column("keys")]
    sizes = [x.shape[1] for x in keys]
    whole = np.zeros((sum(sizes), 8), np.uint8)
    whole[:, 1:] = np.concatenate(keys, 1)[::-1].T
    _, place = np.unique(whole.view(np.uint64).ravel(), return_inverse=True)
    counts = np.concatenate([_unpack(x.as_py()) for x in shard.column("counts")])
    sums = np.bincount(place, weights=counts).astype(np.int64)
    parts = np.split(sums[place].astype(np.uint32), np.cumsum(sizes)[:-1])
    totals = np.array([sums.sum(), (sums > 0).sum(), (sums == 1).sum()], np.int64)
    return pa.table({"chunk": pa.array([*shard.column("chunk").to_pylist(), -1], pa.int64()),
                     "shard": pa.array([shard.column("shard")[0].as_py()] * (len(parts) + 1), pa.int32()),
                     "counts": pa.array([*(x.tobytes() for x in parts), totals.tobytes()], pa.binary())})


def _split(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Documents, and their tokens, that make a row of counts."""
    ends, first, begin = np.cumsum(lengths), 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, begin + PART_TOKENS, side="right")))
        yield slice(first, last), slice(begin, int(ends[last - 1]))
        first, begin = last, int(ends[last - 1])


def _seen(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """For each token of a chunk how often it and its pair with the one before were seen."""
    sums = {row["shard"]: np.frombuffer(row["counts"], np.uint32) for row in right.to_pylist()}
    one, two = (np.concatenate([np.zeros(0, np.uint32), *(sums[n] for n in sorted(sums) if n % 2 == kind)]) for kind in (0, 1))
    out = []
    for batch in left.to_batches():
        for row in batch.to_pylist():
            lengths, places, words = _read(row)
            word = np.empty_like(one)
            word[np.argsort(words)] = one
            _, pair = _numbered(_pairs(words, places, lengths))
            end = word[places[-1]]  # the last token is an end, the context of every first word
            out += [{"doc_ids": row["doc_ids"][docs], "held_out": row["held_out"][docs], "lengths": _pack(lengths[docs]),
                     "words": _pack(np.append(word[places[tokens]], end)), "pairs": _pack(two[pair[tokens]])} for docs, tokens in _split(lengths)]
    kinds = pa.schema([("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), *((n, pa.binary()) for n in ("lengths", "words", "pairs"))])
    return pa.Table.from_pylist(out, kinds)


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row and its lengths, and for each token its count, that of its context and
    of both together."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths, word, both = (_unpack(row[name]).astype(np.int64) for name in ("lengths", "words", "pairs"))
            before = np.roll(word[:-1], 1)
            before[np.cumsum(lengths) - lengths] = word[-1]
            yield row, lengths, word[:-1], before, both


def _parts(word: np.ndarray, context: np.ndarray, both: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four estimates of each token, and the bucket of its context."""
    tokens, distinct, once = totals
    unseen = once / max(tokens, 1)
    parts = np.stack([both / np.maximum(context, 1), word / max(tokens, 1), np.where(word == 0, unseen, 0.0),
                      (word + 0.1) / (tokens + 0.1 * (distinct + 1))])
    return parts, np.minimum(np.ceil(np.log2(context + 1)), BUCKETS - 1).astype(np.int64)


def _learn(totals: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = np.zeros((BUCKETS, 4))
        for row, lengths, word, context, both in _estimates(batches):
            taught = np.flatnonzero(np.repeat(~np.array(row["held_out"], bool), lengths))
            # each token in turn is held out: its own occurrence is deleted from all counts
            parts, bucket = _parts(word[taught] - 1, context[taught] - 1, both[taught] - 1, totals)
            mixed = parts * weights[bucket].T
            mixed /= mixed.sum(0)
            for n in range(4):
                shares[:, n] += np.bincount(bucket, weights=mixed[n], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), **{f"w{n}": shares[:, n] for n in range(4)}})

    return run


def _score(totals: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lengths, word, context, both in _estimates(batches):
            parts, bucket = _parts(word, context, both, totals)
            add = lambda x: np.add.reduceat(x, np.cumsum(lengths) - lengths)
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": lengths,
                "n_known": add((word > 0).astype(np.int64)), "base_score": add(np.log10(parts[3])), "score": add(np.log10((parts * weights[bucket].T).sum(0)))})

    return run


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _stored(rows: DataFrame, schema: str, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back; their size decides how much disk a run takes."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def likelihoods(docs: DataFrame, held_out: Column, rounds: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the log10 probability of the whole
    text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words with A-Z in lower case and one end per text, so null and empty
    texts have one token.  The model learns from all rows for which ``held_out`` (an
    expression on doc_id) is not true.  ``base_score`` uses the add-0.1 estimate alone.
    """
    spark = configure(docs.sparkSession)
    path = work_dir(spark, "language_model")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    chunks = _stored(rows.mapInArrow(_chunks, _CHUNK), _CHUNK, path)
    shards = max(SHARDS, 1 << chunks.count().bit_length())
    sent = chunks.mapInArrow(lambda batches: _send(batches, shards), _COUNTS)
    with shuffles_freed(spark):
        sums = _stored(sent.groupBy("shard").applyInArrow(_add_up, _SUMS), _SUMS, f"{path}-sums")
    found = [(r["shard"], np.frombuffer(r["counts"], np.int64)) for r in sums.where("chunk = -1").collect()]  # one per shard
    totals = sum((x for shard, x in found if shard % 2 == 0), np.zeros(3, np.int64))
    both = chunks.groupBy("chunk").cogroup(sums.where("chunk >= 0").groupBy("chunk"))
    with shuffles_freed(spark):
        seen = _stored(both.applyInArrow(_seen, _SEEN), _SEEN, f"{path}-seen")
    weights = np.full((BUCKETS, 4), 0.25)
    shares = "bucket long, w0 double, w1 double, w2 double, w3 double"
    for _ in range(rounds):
        step = seen.mapInArrow(_learn(totals, weights), shares).groupBy("bucket").agg(*[F.sum(f"w{n}").alias(f"w{n}") for n in range(4)])
        for row in step.collect():
            new = np.array([row[f"w{n}"] for n in range(4)]) + 0.01
            weights[row["bucket"]] = new / new.sum()
    scores = seen.mapInArrow(_score(totals, weights), _SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(totals[0])).cast("long").alias("train_tokens"), "base_score", "score")
