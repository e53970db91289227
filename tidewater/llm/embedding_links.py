"""Near-duplicate vectors by binary codes, with the cosine checked on the vectors.

Iterative quantisation learns a rotation after which the signs of the coordinates
keep as much of the vectors as they can.  The signs make a 64-bit code, and rotations
learned from different starts make further ones.  Multi-index tables key every vector
by selections of the codes' bits, so two vectors are compared when one selection is
equal.  No bit serves two tables: a pair that one table misses is not likelier to be
missed by the next.  A pair found in several tables counts in the first only, which
the codes tell, so no list of pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed, configure

from .components import components

#: Vectors that the rotation is learned from, at most (those of least hash).
SAMPLE = 20_000
BITS = 64
#: Chance of missing a pair whose cosine is just high enough, at most, and the fewest tables.
MISS = 0.03
LEAST_TABLES = 32
#: Vectors of one table entry that a task compares at once; larger entries are split.
BLOCK = 1024


def learn_rotation(sample: np.ndarray, start: int = 0, rounds: int = 50) -> np.ndarray:
    """Projection of vectors to BITS balanced coordinates, by iterative quantisation."""
    size = sample.shape[1]
    random = np.random.default_rng(start)
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(size, size) if len(sample) > 1 else np.eye(size))
    axes = axes[:, ::-1][:, :BITS]
    rotation = np.linalg.qr(random.normal(size=(BITS, BITS)))[0][: axes.shape[1]]
    flat = sample @ axes
    if size >= BITS:  # with fewer dimensions than bits the random projection stays
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
            rotation = (left @ right).T
    return axes @ rotation


def table_bits(vectors: int, least: float) -> list[tuple[int, int]]:
    """The code, and the mask of its bits, that each table looks at.

    Keys have about log2 of the number of vectors bits, so that entries stay small.
    Wider keys are equal less often, which more tables make up for: two vectors with
    a cosine of ``least`` agree in a bit with a chance of 1 - acos(least) / pi.
    """
    width = min(max(math.ceil(math.log2(max(vectors, 2))), 8), 40)
    found = (1 - math.acos(least) / math.pi) ** width
    tables = max(LEAST_TABLES, math.ceil(math.log(MISS) / math.log1p(-found)))
    random, each = np.random.default_rng(1), BITS // width
    bits = [part for _ in range(math.ceil(tables / each)) for part in random.permutation(BITS)[:each * width].reshape(each, width)]
    return [(n // each, sum(1 << int(b) for b in part)) for n, part in enumerate(bits[:tables])]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def vector_codes(vectors: np.ndarray, projections: list[np.ndarray]) -> np.ndarray:
    """A row for each vector with its code under each projection."""
    return np.hstack([np.packbits(vectors @ p > 0, axis=1, bitorder="little").view("<u8") for p in projections])


def _coded(projections: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = vector_codes(_matrix(batch.column("vector")), projections).view(np.int64)
                offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
                yield pa.record_batch({"node": batch.column("node"), "copies": batch.column("copies"), "vector": batch.column("vector"),
                                       "codes": pa.ListArray.from_arrays(offsets, codes.ravel())})

    return run


def _roots(count: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked to through the pairs."""
    root = np.arange(count)
    while len(one):
        a, b = root[one], root[other]
        open_ = a != b
        one, other, a, b = one[open_], other[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compare(tables: list[tuple[int, int]], least: float):
    """Links of all pairs of a table entry, in batches that end with an entry."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        table, key, a, b, sub = (rows.column(c).to_numpy() for c in ("table", "key", "a", "b", "sub"))
        edge = np.flatnonzero(np.r_[True, (np.diff(table) != 0) | (np.diff(key) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)])
        end = np.repeat(np.r_[edge[1:], len(key)], np.diff(np.r_[edge, len(key)]))
        vector = _matrix(rows.column("vector").combine_chunks())
        vector /= np.linalg.norm(vector, axis=1, keepdims=True)
        codes = rows.column("codes").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(key), -1)
        copies = rows.column("copies").to_numpy()
        count, found = np.zeros(len(key), np.int64), []
        first, step = np.arange(len(key)), 1
        while len(first := first[first + step < end[first]]):
            second = first + step
            use = (a[first] == b[first]) | (sub[first] != sub[second])
            one, two = first[use], second[use]
            near = np.einsum("ij,ij->i", vector[one], vector[two]) >= least
            one, two = one[near], two[near]
            for n, (code, mask) in enumerate(tables):  # found before, in an earlier table?
                fresh = ((codes[one, code] ^ codes[two, code]) & np.uint64(mask) != 0) | (table[one] <= n)
                one, two = one[fresh], two[fresh]
            np.add.at(count, one, copies[two])
            np.add.at(count, two, copies[one])
            found.append((one, two))
            step += 1
        pairs = [np.concatenate([*x, np.zeros(0, np.int64)]) for x in (zip(*found) if found else ((), ()))]
        root = _roots(len(key), *pairs)
        keep = np.flatnonzero(count)
        node = rows.column("node").combine_chunks()
        return pa.record_batch({"node": node.take(pa.array(keep)), "links": count[keep], "other": node.take(pa.array(root[keep]))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        entry = lambda batch, n: [batch.column(c)[n].as_py() for c in ("table", "key", "a", "b")]
        for batch in batches:
            if not batch.num_rows:
                continue
            cut = batch.num_rows
            last = entry(batch, cut - 1)
            while cut and entry(batch, cut - 1) == last:
                cut -= 1
            if cut or held and entry(held[-1], held[-1].num_rows - 1) != last:
                if held or cut:
                    yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links,
    component_id (the smallest vec_id reachable by links) and kept.

    Two vectors are linked if they were found and their cosine is ``least`` or more.
    Vectors that are null, zero, hold null or non-finite components, or are not of
    the table's most common length are linked with nothing.  Rows that share a
    vec_id stay apart unless they are linked.  Further columns are ignored.
    """
    spark = configure(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(good, F.unhex(F.sha2(F.array_join("vector", ",").cast("binary"), 256))))
    rows = checkpointed(rows)
    sizes = rows.where("node is not null").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    nodes = (rows.where(F.col("node").isNotNull() & (F.size("vector") == common["size"]))
             .groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    sample = np.array([x[0] for x in nodes.orderBy("node").limit(SAMPLE).select("vector").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    tables = table_bits(common["count"], least)
    projections = [learn_rotation(sample, start) for start in range(tables[-1][0] + 1)]
    coded = checkpointed(nodes.mapInArrow(_coded(projections), "node binary, copies long, vector array<double>, codes array<long>"))

    signed = lambda mask: mask - (1 << BITS if mask >> BITS - 1 else 0)
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("table"), F.col("codes")[code].bitwiseAND(F.lit(signed(mask)).cast("long")).alias("key"))
                               for n, (code, mask) in enumerate(tables)])).alias("entry")
    entries = coded.select("node", keys).select("node", "entry.*")
    shared = entries.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    split = (entries.join(shared, ["table", "key"]).withColumn("sub", F.pmod(F.xxhash64("node"), parts).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("node", "table", "key", "sub", F.least("sub", "with").alias("a"), F.greatest("sub", "with").alias("b")))
    order = ["table", "key", "a", "b"]
    found = checkpointed(split.join(coded, "node").repartition(*order).sortWithinPartitions(*order)
                         .mapInArrow(_compare(tables, least), "node binary, links long, other binary"))

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("u"), F.col("other").alias("v")))
    out = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(counts, "node", "left")
           .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = (out.where("copies is not null").groupBy("component").agg(F.min("vec_id").alias("smallest")))
    component = F.when(F.col("copies").isNotNull(), F.col("smallest")).otherwise(F.col("vec_id"))
    return out.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
