"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Vectors are spread over blocks, and every block meets every anchor.  A block packs its
vectors in an R-tree by sort-tile-recursion.  The bounding box of a node gives an
interval for its inner products with an anchor, coordinate by coordinate, and a queue
opens the most promising node first, until no box can hold a better row.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import configure, work_dir

#: Vectors in a block, anchors that meet a block in one task, vectors in a leaf, children of a node.
BLOCK, ANCHORS = 4096, 8192
LEAF, CHILDREN = 64, 8

_FOUND = "anchor_id long, wanted int, found_id long, score long"


def _tiles(points: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    """``rows`` cut into leaves: sorted and sliced along one axis, each slice along the next."""
    leaves = math.ceil(len(rows) / LEAF)
    if leaves <= 1:
        return [rows]
    slabs = max(2, math.ceil(leaves ** (1 / len(axes))))
    size = math.ceil(leaves / slabs) * LEAF
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    return [leaf for start in range(0, len(rows), size) for leaf in _tiles(points, rows[start: start + size], np.roll(axes, -1))]


class PackedTree:
    """An R-tree over labelled vectors; each leaf holds vectors of one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        axes = np.argsort(-points.astype(np.float64).var(axis=0), kind="stable")
        leaves = [leaf for label in np.unique(labels) for leaf in _tiles(points, np.flatnonzero(labels == label), axes)]
        order = np.concatenate(leaves)
        self.ids, self.points = ids[order], points[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        starts = self.ends - [len(x) for x in leaves]
        low, high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        kinds = labels[order][starts]
        levels = [(low, high, kinds, kinds)]
        while len(levels[-1][0]) > 1:
            low, high, least, most = levels[-1]
            starts = np.arange(0, len(low), CHILDREN)
            levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                           np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))
        self.sizes = [len(x[0]) for x in levels]
        self.low, self.high, self.least, self.most = (np.concatenate(x) for x in zip(*levels))

    def children(self, node: int) -> range:
        """The nodes below ``node``; none for a leaf.  Leaves come first, the root last."""
        first = 0
        for below, size in zip([0, *self.sizes], self.sizes):
            if node < first + size:
                start = first - below + (node - first) * CHILDREN
                return range(start, min(start + CHILDREN, first)) if first else range(0)
            first += size
        raise IndexError(node)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each anchor with anything in each node's box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class _Best:
    """The first ``k`` rows by falling score, then id, with a score from ``low`` to ``high``."""

    def __init__(self, low: int, high: int, k: int) -> None:
        self.low, self.high, self.k, self.rows = low, high, k, []

    def offer(self, score: int, row: int) -> None:
        if self.low <= score <= self.high:
            insort(self.rows, (-score, row))
            if len(self.rows) > self.k:
                self.rows.pop()
            if len(self.rows) == self.k:
                self.low = -self.rows[-1][0]  # equal scores may still win by their id


def search(tree: PackedTree, nodes: list[range], anchor: np.ndarray, least: np.ndarray, most: np.ndarray,
           fits: np.ndarray, own: int | None, best: list[_Best]) -> None:
    """Offer the rows of ``tree`` that can matter to ``best``, most promising nodes first.

    ``least`` and ``most`` bound the anchor's scores in each node, ``fits`` flags nodes
    that hold a suitable label, and the row ``own`` is left out."""
    root = len(nodes) - 1
    queue = [(-most[root], root)] if fits[root] else []
    top = max(b.high for b in best)
    while queue:
        bound, node = heapq.heappop(queue)
        low = min(b.low for b in best)
        if -bound < low:
            return
        if len(nodes[node]):
            for child in nodes[node]:
                if fits[child] and most[child] >= low and least[child] <= top:
                    heapq.heappush(queue, (-most[child], child))
            continue
        start = tree.ends[node - 1] if node else 0
        scores = tree.points[start: tree.ends[node]] @ anchor
        for n in np.flatnonzero((scores >= low) & (scores <= top)).tolist():
            row = int(tree.ids[start + n])
            if row != own:
                for b in best:
                    b.offer(int(scores[n]), row)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search_block(same_label: bool, k: int):
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if anchors.num_rows and vectors.num_rows:
            points, centres = _matrix(vectors["vector"], vectors.num_rows), _matrix(anchors["vector"], anchors.num_rows)
            if float(np.abs(points).max()) * float(np.abs(centres).max()) * points.shape[1] < 2 ** 53:
                points, centres = points.astype(np.float64), centres.astype(np.float64)  # exact, and faster
            tree = PackedTree(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), points)
            nodes = [tree.children(n) for n in range(len(tree.low))]
            windows = anchors["windows"].to_pylist()
            for start in range(0, len(centres), 256):
                part = slice(start, start + 256)
                bounds = tree.intervals(centres[part])
                for centre, own, label, wanted, least, most in zip(
                        centres[part], anchors["vec_id"][part].to_pylist(), anchors["label"][part].to_pylist(), windows[part], *bounds):
                    inside = (tree.least <= label) & (label <= tree.most)
                    fits = inside if same_label else (tree.least != label) | (tree.most != label)
                    best = [_Best(w["low"], w["high"], k) for w in wanted]
                    search(tree, nodes, centre, least, most, fits, own if same_label else None, best)
                    found += [(own, n, row, -fall) for n, b in enumerate(best) for fall, row in b.rows]
        columns = list(zip(*found)) or [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(x, t) for x, t in zip(columns, kinds)], ["anchor_id", "wanted", "found_id", "score"])

    return run


def _first(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor's first ``positives`` rows of its label, the first ``negatives`` rows of
    other labels that score from ``least`` to ``most`` percent of the positive.

    ``vectors`` holds vec_id, embedding and label; ``is_anchor`` is a condition on vec_id and
    label.  Components count as floor(scale * x), a score is the inner product of two rows,
    and equal scores rank by vec_id.  One row per negative: anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score.

    Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite component
    take no part, nor do components so large that a score might not fit in 64 bits.  Only
    vectors of the same length are compared.  Of rows that share a vec_id one stays, that with the
    least label and vector.  A positive with a score below 0 has no negatives, and an empty table
    gives no rows.  Other columns are ignored.
    """
    spark = configure(vectors.sparkSession)
    root = work_dir(spark, "hard_negatives")
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floors = F.transform(value, lambda x: F.floor(x * scale))
    largest = F.array_max(F.transform(value, lambda x: F.abs(x * scale))) + 1
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
            .where(largest * largest * F.size("embedding") < 2.0 ** 63)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), floors.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).write.parquet(f"{root}/vectors")
    rows = spark.read.parquet(f"{root}/vectors")
    count = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("anchor").alias("anchors")).first()
    blocks, chunks = (max(1, math.ceil(count[name] / size)) for name, size in (("all", BLOCK), ("anchors", ANCHORS)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["length", "block", "chunk"]
    spread = (rows.select("vec_id", "label", "vector", F.size("vector").alias("length"), part(blocks).alias("block"), each(chunks).alias("chunk")))

    def scan(anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        every = anchors.select("vec_id", "label", "vector", "windows", F.size("vector").alias("length"), part(chunks).alias("chunk"), each(blocks).alias("block"))
        found = every.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(_search_block(same_label, k), _FOUND)
        return _first(found, k)

    anchors = spark.read.parquet(f"{root}/vectors").where("anchor")
    bound = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    anywhere = F.array(bound(F.lit(-2 ** 63), F.lit(2 ** 63 - 1)))
    scan(anchors.withColumn("windows", anywhere), True, positives).write.parquet(f"{root}/positives")
    near = spark.read.parquet(f"{root}/positives").select(
        "anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # in whole numbers: least * positive <= 100 * negative <= most * positive
    low, high = F.expr(f"(positive_score * {least} + 99) div 100"), F.expr(f"positive_score * {most} div 100")
    own = F.struct("wanted", F.when(F.col("positive_score") >= 0, bound(low, high)).otherwise(bound(F.lit(1), F.lit(0))).alias("window"))
    windows = (near.select(F.col("anchor_id").alias("vec_id"), own.alias("own"))
               .groupBy("vec_id").agg(F.array_sort(F.collect_list("own"))["window"].alias("windows")))  # one per positive
    found = scan(anchors.join(windows, "vec_id"), False, negatives)
    return found.join(near, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
