"""Distributed numbering and count batches, including a partition far larger than the rest."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.batching import count_batches, in_batches, number_in_partition, previous_row, ring_retention
from tidewater.session import configure


def _log(spark, sizes, gap=3):
    rows = [("t", p, i * gap + (i % 2)) for p, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


def test_numbering_matches_row_number_with_a_hot_partition(spark):
    configure(spark)
    log = _log(spark, {0: 20000, 1: 7, 2: 1, 3: 0})
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = number_in_partition(log).select("partition", "offset", "n")
        expected = log.select("partition", "offset", (F.row_number().over(
            Window.partitionBy("topic", "partition").orderBy("offset")) - 1).alias("n"))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_previous_row(spark):
    log = _log(spark, {0: 50, 1: 3})
    got = {(r.partition, r.offset): r.prev_offset for r in previous_row(log, "offset", ["offset"]).collect()}
    for (p, o), prev in got.items():
        earlier = [x for (q, x) in got if q == p and x < o]
        assert prev == (max(earlier) if earlier else None)


def test_batch_boundaries(spark):
    log = _log(spark, {0: 0, 1: 4, 2: 5, 3: 6})
    got = {(r.partition, r.batch_no): r.rows for r in count_batches(log, 5).collect()}
    assert got == {(1, 0): 4, (2, 0): 5, (3, 0): 5, (3, 1): 1}
    complete = {(r.partition, r.batch_no) for r in count_batches(log, 5, include_tail=False).collect()}
    assert complete == {(2, 0), (3, 0)}


def test_ring_keeps_newest_slots(spark):
    log = _log(spark, {0: 23})
    got = sorted((r.batch_no, r.slot, r.rows) for r in ring_retention(log, 5, 3).collect())
    assert got == [(2, 2, 5), (3, 0, 5), (4, 1, 3)]


def test_messages_find_their_batch_without_meeting_in_one_task(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    log = _log(session, {0: 95, 1: 7})
    rows = in_batches(log, ring_retention(log, 10, 4))
    assert "SortMergeJoin" not in rows._jdf.queryExecution().sparkPlan().toString().split("_starts")[0]
    found = {(r["partition"], r["batch_no"], r["slot"]): r["count"] for r in rows.groupBy("partition", "batch_no", "slot").count().collect()}
    assert found == {(0, 6, 2): 10, (0, 7, 3): 10, (0, 8, 0): 10, (0, 9, 1): 5, (1, 0, 0): 7}
