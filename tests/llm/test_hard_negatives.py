"""Hard negatives against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string"


def expected(rows, anchors, k=5):
    found = []
    vectors = {r[0]: np.floor(256 * np.array(r[1])).astype(np.int64) for r in rows}
    labels = {r[0]: r[2] for r in rows}
    for a in anchors:
        score = {v: int(vectors[v] @ vectors[a]) for v in vectors if len(vectors[v]) == len(vectors[a])}
        order = sorted(score, key=lambda v: (-score[v], v))
        for p in [v for v in order if v != a and labels[v] == labels[a]][:k]:
            near = [v for v in order if labels[v] != labels[a] and 80 * score[p] <= 100 * score[v] <= 100 * score[p]][:k]
            found += [(a, p, n + 1, v, score[p], score[v]) for n, v in enumerate(near)]
    return found


@pytest.mark.parametrize("size", [3, 24])
def test_negatives_equal_a_full_search(spark, monkeypatch, size):
    for name, value in (("BLOCK", 300), ("ANCHORS", 20), ("LEAF", 8), ("CHILDREN", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(size)
    centres = draw.normal(size=(5, size))
    vectors = np.round(centres[draw.integers(0, 5, 900)] + draw.normal(size=(900, size)), 1)
    vectors[500:600] = vectors[500]  # ties
    rows = [(n, v.tolist(), int(draw.integers(0, 4)), "x") for n, v in enumerate(vectors)]
    rows += [(2000, [1.0, 2.0], 1, "x"), (2010, [1.0, 2.5], 1, "x"), (2011, [1.0, 1.9], 2, "x")]  # of another length
    good = list(rows)
    rows += [(3000, None, 1, "x"), (3010, [None] * size, 1, "x"), (3020, [float("nan")] * size, 1, "x"), (3030, [], 1, "x"),
             (3040, [1e300] * size, 1, "x"), (3050, [1.0] * size, None, "x"), (None, [1.0] * size, 1, "x"), rows[40]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    wanted = expected(good, [r[0] for r in good if r[0] % 10 == 0])
    assert sorted(map(tuple, found)) == sorted(wanted) and len(wanted) > 300


def test_large_components_are_exact(spark):
    big = [(n, [1e5 + n / 256, 3e5 + 7 * n / 256], n % 2, "x") for n in range(12)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(big, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected(big, [0])) and found


def test_an_empty_table_gives_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
