"""Offset and landing-state jobs on small made-up tables with odd rows."""

from pyspark.sql import functions as F

from tidewater.operators import offsets
from tidewater.session import configure


def _ts(df, col):
    return df.withColumn(col, F.col(col).cast("timestamp"))


def test_consumer_lag(spark):
    configure(spark)
    # Made-up commits: a partition with no messages, a later commit winning, a tie on time.
    commits = _ts(spark.createDataFrame(
        [("g", "t", 0, 5, "2025-01-01"), ("g", "t", 1, 3, "2025-01-01"), ("g", "t", 1, 9, "2025-01-02"),
         ("h", "t", 1, 4, "2025-01-03"), ("h", "t", 1, 2, "2025-01-03")],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at string"),
        "committed_at")
    msgs = spark.createDataFrame([("t", 1, o) for o in [0, 2, 4, 8, 9, 10, 12]],
                                 "topic string, partition int, offset bigint")
    got = {(r.group_id, r.partition): (r.resume_offset, r.log_end, r.offset_lag, r.message_lag)
           for r in offsets.consumer_lag(commits, msgs).collect()}
    assert got == {("g", 0): (5, None, None, 0), ("g", 1): (9, 13, 4, 3), ("h", 1): (4, 13, 9, 5)}


def test_commit_regressions_and_gaps(spark):
    configure(spark)
    commits = _ts(spark.createDataFrame(
        [("g", "t", 0, 10, "2025-01-01", None), ("g", "t", 0, 10, "2025-01-01", None),
         ("g", "t", 0, 0, "2025-01-02", "restart"), ("g", "t", 0, 0, "2025-01-02", ""),
         ("g", "t", 0, 7, "2025-01-03", None)],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at string, "
        "metadata string"), "committed_at")
    got = [(r.previous_offset, r.committed_offset) for r in offsets.commit_regressions(commits).collect()]
    assert got == [(10, 0)]
    msgs = spark.createDataFrame([("t", 0, o) for o in [3, 4, 7, 8, 12]] + [("t", 1, 5)],
                                 "topic string, partition int, offset bigint")
    gaps = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in offsets.offset_gaps(msgs).collect())
    assert gaps == [(0, 5, 6, 2), (0, 9, 11, 3)]


def test_dedupe_and_merge_landed(spark):
    configure(spark)
    landed = _ts(spark.createDataFrame(
        [("t", 0, 1, "a", 1, "2025-01-01"), ("t", 0, 1, "b", 1, "2025-01-01"), ("t", 0, 1, None, 1, "2025-01-01"),
         ("t", 0, 2, "x", 3, "2025-01-02"), ("t", 0, 2, "y", 2, "2025-01-02")],
        "topic string, partition int, offset bigint, value string, batch_id bigint, landed_at string"),
        "landed_at")
    kept = {r.offset: (r.value, r.batch_id) for r in offsets.dedupe_landed(landed).collect()}
    assert kept == {1: ("b", 1), 2: ("x", 3)}
    msgs = spark.createDataFrame([("t", 0, 1, b"new"), ("t", 0, 5, b"\xff"), ("t", 0, 6, None)],
                                 "topic string, partition int, offset bigint, value binary")
    merged = offsets.merge_into_landed(landed, msgs, "2025-03-15 00:00:00")
    rows = {r.offset: (r.value, r.batch_id) for r in merged.collect()}
    assert rows == {1: ("b", 1), 2: ("x", 3), 5: ("\ufffd", 4), 6: (None, 4)}
    again = offsets.merge_into_landed(merged, msgs, "2025-03-16 00:00:00")
    assert sorted(again.collect()) == sorted(merged.collect())
