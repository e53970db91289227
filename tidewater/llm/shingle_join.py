"""Groups of documents whose sets of word shingles overlap by Jaccard similarity.

Shingles are hashed into 64 groups, and the counts per group make a document a
point.  The summed minima of two points' coordinates bound the overlap of their
sets from above, for single documents as for boxes of an R-tree.  One tree over
all documents would compare almost everything with everything, because boxes of
so many dimensions overlap; so trees are built inside blocks of documents that
share a min-hash band, with so many bands that a pair at the threshold is missed
once in twenty million.

Documents with equal sets are one node, and blocks with equal members are one
block.  The sets travel to their blocks, where surviving pairs are verified; only
links that join two groups leave a task, so the output grows with the documents and
not with the pairs.  A block too large for one task is split into parts that share
one document; what stays apart in them is then searched in all parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed, configure, work_dir

from .components import components
from .text_arrays import flat_bytes, lower_ascii, mix, span_hashes, text_slices, word_spans

WORDS = 5
#: Min-hashes of a band, and the chance that no band finds a pair at the threshold.
ROWS, MISS = 4, 5e-8
GROUPS = 64
#: Documents and shingles of a block that one tree indexes; larger blocks have more trees.
TREE_POINTS, TREE_SHINGLES = 4096, 1 << 20
FAN = 16

_PROFILE = "doc_id long, mark long, node binary, n_shingles long, bands array<long>"


def band_count(percent: int) -> int:
    """Bands that find a pair with a similarity of ``percent``; lower ones need more."""
    return max(1, math.ceil(math.log(MISS) / math.log1p(-min(percent / 100, 0.999) ** ROWS)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words than a
    shingle has one for its whole sequence, a text without words has none."""
    starts, ends, text = word_spans(lower_ascii(data), offsets)
    hashes = span_hashes(lower_ascii(data), starts, ends)
    first = np.searchsorted(text, np.arange(len(offsets)))
    rolled = np.zeros(len(hashes), np.uint64)
    full = max(len(hashes) - words + 1, 0)
    for n in range(words):
        rolled[:full] = mix(rolled[:full] + hashes[n: n + full] + np.uint64(n))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a: b - words + 1]))
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for h in range(a, b):
                value = mix(value + hashes[h: h + 1])
            sets.append(value)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _digests(flat: np.ndarray, first: np.ndarray) -> list[bytes]:
    """128 bits that stand for each set."""
    sums = [np.add.reduceat(mix(flat + np.uint64(n)), first) for n in (1, 2)]
    return [own.tobytes() for own in np.stack(sums, 1)]


def _profiles(words: int, count: int):
    factors = mix(np.arange(1, count * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(*flat_bytes(batch.column("text")), words)
            size = np.array([*map(len, sets)], np.int64)
            some = np.flatnonzero(size)
            flat, first = np.concatenate([*sets, np.zeros(0, np.uint64)]), (np.cumsum(size) - size)[some]
            node, bands = [None] * len(sets), [None] * len(sets)
            if len(some):
                least = np.stack([np.minimum.reduceat((flat * k) >> np.uint64(32), first) for k in factors], 1)
                least = least.reshape(len(some), count, ROWS)
                keys = np.arange(count, dtype=np.uint64)[None, :] + np.zeros((len(some), 1), np.uint64)
                for n in range(ROWS):
                    keys = mix(keys + least[:, :, n])
                for at, own, band in zip(some.tolist(), _digests(flat, first), keys.astype(np.int64)):
                    node[at], bands[at] = own, band
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "mark": batch.column("mark"), "node": pa.array(node, pa.binary()), "n_shingles": size,
                "bands": pa.array(bands, pa.list_(pa.int64()))})

    return run


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles of each set fall into each group."""
    row = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    group = (np.concatenate(sets) >> np.uint64(58)).astype(np.int64)
    return np.bincount(row * GROUPS + group, minlength=len(sets) * GROUPS).astype(np.uint32).reshape(-1, GROUPS)


class CountTree:
    """A packed R-tree over count vectors.  Only the upper corners of boxes and the
    smallest set in them matter for the bound."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.arange(len(sizes))
        self._sort(counts, 0, len(sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FAN:
            points, least = self.levels[-1]
            edges = np.arange(0, len(least), FAN)
            self.levels.append((np.maximum.reduceat(points, edges), np.minimum.reduceat(least, edges)))

    def _sort(self, counts: np.ndarray, low: int, high: int) -> None:
        """Order points so that neighbours are alike: halve by the widest coordinate."""
        if high - low <= FAN:
            return
        part = self.order[low:high]
        own = counts[part]
        middle = (high - low) // 2
        self.order[low:high] = part[np.argpartition(own[:, own.var(0).argmax()], middle)]
        self._sort(counts, low, low + middle)
        self._sort(counts, low + middle, high)

    def search(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) whose sets may be similar enough."""
        top = len(self.levels[-1][1])
        query, node = np.repeat(np.arange(len(sizes)), top), np.tile(np.arange(top), len(sizes))
        for depth, (corner, least) in reversed([*enumerate(self.levels)]):
            kept = []
            for at in range(0, len(query), 1 << 16):
                q, n = query[at: at + (1 << 16)], node[at: at + (1 << 16)]
                bound = np.minimum(counts[q], corner[n]).sum(1, dtype=np.int64)
                # overlap i of sets a and b is enough if 100 i >= percent (a + b - i)
                other = np.maximum(least[n], -(-sizes[q] * percent // 100))
                kept.append(at + np.flatnonzero((100 + percent) * bound >= percent * (sizes[q] + other)))
            good = np.concatenate([*kept, np.zeros(0, np.int64)])
            query, node = query[good], node[good]
            if depth:
                below = len(self.levels[depth - 1][1])
                query = np.repeat(query, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, node = query[node < below], node[node < below]
        return query, self.order[node]


class Block:
    """Documents of one tree, and which of them are known to be connected."""

    def __init__(self, node: np.ndarray, component: np.ndarray, counts: np.ndarray, sets: list[np.ndarray]) -> None:
        self.node, self.sizes = node, np.array([*map(len, sets)])
        self.tree = CountTree(counts, self.sizes)
        self.shingles, self.places = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.slots: dict[bytes, int] = {}
        self.slot = self._slots(component)

    def _slots(self, component: np.ndarray) -> np.ndarray:
        slot = np.array([self.slots.setdefault(c, len(self.slots)) for c in component])
        known = getattr(self, "root", np.zeros(0, np.int64))
        self.root = np.concatenate([known, np.arange(len(known), len(self.slots))])
        return slot

    def apart(self) -> np.ndarray:
        """Documents outside the largest group."""
        group = self.root[self.slot]
        return np.flatnonzero(group != np.bincount(group).argmax())

    def _overlaps(self, own: np.ndarray) -> np.ndarray:
        """Shingles that each document shares with the set ``own``."""
        place = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        shared = np.zeros(len(self.shingles), np.uint8)
        shared[place[self.shingles[place] == own]] = 1
        return np.add.reduceat(shared[self.places], self.first, dtype=np.int64)

    def join(self, node: np.ndarray, component: np.ndarray, counts: np.ndarray, sets: list[np.ndarray],
             percent: int) -> Iterator[tuple[bytes, bytes]]:
        """Links from the given documents to those of the tree that join two groups."""
        slot, sizes = self._slots(component), np.array([*map(len, sets)])
        step = max(1, (1 << 20) // len(self.node))
        for at in range(0, len(node), step):
            query, point = self.tree.search(counts[at: at + step], sizes[at: at + step], percent)
            order = np.argsort(query, kind="stable")
            query, point = query[order] + at, point[order]
            edges = np.flatnonzero(np.diff(query, prepend=-1))
            for n, found in zip(query[edges].tolist(), np.split(point, edges[1:])):
                found = found[self.root[self.slot[found]] != self.root[slot[n]]]
                if not len(found):
                    continue
                # overlap i of sets a and b is enough if 100 i >= percent (a + b - i)
                near = found[(100 + percent) * self._overlaps(sets[n])[found] >= percent * (sizes[n] + self.sizes[found])]
                groups, one = np.unique(self.root[self.slot[near]], return_index=True)
                self.root[np.isin(self.root, groups)] = self.root[slot[n]]
                yield from ((node[n], other) for other in self.node[near[one]])


def _columns(batches: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(batches)
    node, component = (np.array(table.column(c).to_pylist(), object) for c in ("node", "component"))
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    return node, component, group_counts(sets), sets


def _link_blocks(percent: int):
    """Rows come by block and part, first the documents to index, then those to search for.
    A part without the latter is searched for its own documents."""

    def links(points: list[pa.RecordBatch], queries: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
        rows = _columns(points)
        block, asked = Block(*rows), False
        for batch in queries:
            asked = True
            yield from block.join(*_columns([batch]), percent)
        if not asked:  # one document first: in a group of near copies it joins most others
            for some in (np.arange(1), None):
                some = block.apart() if some is None else some
                yield from block.join(*(x[some] for x in rows[:3]), [rows[3][n] for n in some], percent)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [*zip(*(batch.column(c).to_pylist() for c in ("band", "part", "query")))]
            edges = [n for n in range(len(keys)) if n == 0 or keys[n] != keys[n - 1]] + [len(keys)]
            yield from ((keys[a], batch.slice(a, b - a)) for a, b in zip(edges, edges[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groupby(pieces(batches), lambda x: x[0][:2]):
            points, rest = [], iter(())
            for key, batch in part:
                if key[2]:
                    rest = chain([batch], (own for _, own in part))
                    break
                points.append(batch)
            found = [*links(points, rest)] if points else []
            if found:
                u, v = zip(*found)
                yield pa.record_batch({"u": pa.array(u, pa.binary()), "v": pa.array(v, pa.binary())})

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(*flat_bytes(batch.column("text")), words)
            # another text may have the same mark: only the node's own set counts
            rows = [n for n, (x, node) in enumerate(zip(sets, batch.column("node").to_pylist()))
                    if len(x) and _digests(x, np.zeros(1, np.int64))[0] == node]
            yield pa.record_batch({"node": batch.column("node").take(pa.array(rows, pa.int64())),
                                   "shingles": pa.array([sets[n].tobytes() for n in rows], pa.binary())})

    return run


def _marked(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text`` and a hash of both, after the columns ``more``."""
    number = F.col("doc_id").cast("long")
    return docs.select(*more, number.alias("doc_id"), "text", F.xxhash64(number, "text").alias("mark"))


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """doc_id, mark, n_shingles and component (null without words) of each marked row."""
    profiles = checkpointed(docs.mapInArrow(_profiles(words, band_count(percent)), _PROFILE))
    nodes = profiles.where("node is not null").groupBy("node").agg(
        F.min("mark").alias("mark"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    # a short hash stands for the node; should two nodes share one, they are only compared more often
    members = nodes.select("n_shingles", F.explode("bands").alias("band"), F.xxhash64("node").alias("h"))
    blocks = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"), F.min("h").alias("hub"), F.bit_xor("h").alias("x")
        ).where("size > 1")
    # bands often hold the same documents: one of them is enough
    blocks = blocks.groupBy("size", "shingles", "hub", "x").agg(F.min("band").alias("band"))
    parts = F.ceil(F.greatest(F.col("size") / TREE_POINTS, F.col("shingles") / TREE_SHINGLES)).cast("int")
    path = work_dir(docs.sparkSession, "shingle_blocks")
    (members.drop("n_shingles").join(blocks.select("band", "hub", parts.alias("parts")), "band")
     .join(nodes.select("node", "mark", F.xxhash64("node").alias("h")), "h").write.parquet(path))
    members = docs.sparkSession.read.parquet(path)  # of known size, so that few members don't move the texts

    texts = members.select("node", "mark").distinct()
    sets = (docs.select("mark", "text").join(texts, "mark").mapInArrow(_sets(words), "node binary, shingles binary")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))

    def found(rows: DataFrame) -> DataFrame:
        rows = rows.select("band", "part", "query", "node", "component").join(sets, "node")
        return (rows.repartition("band", "part").sortWithinPartitions("band", "part", "query")
                .mapInArrow(_link_blocks(percent), "u binary, v binary"))

    own, every = F.pmod("h", F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    links = checkpointed(found(members.select("*", F.explode(F.when(F.col("h") == F.col("hub"), every).otherwise(F.array(own))).alias("part"))
                               .select("*", F.lit(False).alias("query"), F.col("node").alias("component"))))
    split = members.where("parts > 1")
    if not split.isEmpty():
        placed = split.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        largest = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("band").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component"))["component"].alias("main")))
        placed = checkpointed(placed.join(largest.where("groups > 1"), "band"))
        points = placed.select("*", own.alias("part"), F.lit(False).alias("query"))
        asked = placed.where("component <> main").select("*", F.explode(every).alias("part"), F.lit(True).alias("query"))
        links = links.unionByName(found(points.unionByName(asked)))
    return (profiles.select("doc_id", "mark", "n_shingles", "node").join(components(links), "node", "left")
            .select("doc_id", "mark", "n_shingles", F.coalesce("component", "node").alias("component")))


def similar_groups(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the smallest
    doc_id that is reachable by links.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles (A-Z in lower case) is ``percent`` or more.  Documents without words
    are linked with nothing; a document shorter than a shingle is one shingle.  Rows
    that share a doc_id stay apart unless their texts are linked; a null doc_id gets
    the smallest other doc_id of its group, if any.  Further columns are ignored, and an
    empty table gives no rows.
    """
    configure(docs.sparkSession)
    groups = _grouped(_marked(docs), percent, words)
    least = groups.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return groups.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _maybe_in(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``listed`` to rows with a mark: false only where it isn't one of ``marks``.

    Tasks hold a bit for each remainder of the marks, 16 MB at most."""
    size = 1 << min(27, max(15, (16 * marks.count()).bit_length()))
    place, block = F.pmod("mark", F.lit(size)), 1 << 15
    bitmaps = checkpointed(marks.groupBy(F.floor(place / block).alias("_block")).agg(F.bitmap_construct_agg(place % block).alias("_bits")))
    bit = place % block
    octet = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), F.floor(place / block) == F.col("_block"), "left")
            .select(*rows.columns, F.coalesce(F.getbit(octet, (bit % 8).cast("int")) == 1, F.lit(False)).alias("listed")))


def keep_one_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with their columns.

    Of each group one row stays, that with the smallest doc_id (null last), also where
    rows share a doc_id.  Texts without words stay, but for repeats of doc_id and text.
    """
    configure(docs.sparkSession)
    groups = _grouped(_marked(docs), percent, WORDS)
    same = checkpointed(groups.groupBy("component", "doc_id", "mark").agg(F.count(F.lit(1)).alias("copies")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "mark", "copies")
    group = F.coalesce("component", F.concat(F.lit("mark "), F.col("mark").cast("string")).cast("binary"))
    first = checkpointed(same.groupBy(group.alias("group")).agg(F.min(order).alias("first")).select("first.mark", "first.copies"))
    # most rows stay where they lie: only those that may have to go are joined
    doubtful = checkpointed(same.select("mark").join(first.where("copies = 1"), "mark", "left_anti"))
    rows = _maybe_in(_marked(docs, F.struct("*").alias("row")).select("row", "mark"), doubtful)
    kept = rows.where("listed").join(first, "mark")
    repeated = kept.where("copies > 1").groupBy("mark").agg(F.first("row").alias("row"))
    return (rows.where("not listed").select("row.*").unionByName(kept.where("copies = 1").select("row.*"))
            .unionByName(repeated.select("row.*")))
