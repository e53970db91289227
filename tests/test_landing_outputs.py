"""Outputs that appear whole: Arrow files of a stream, and metrics of a landing job."""

import datetime as dt

from tidewater.session import configure, qualified, work_dir
from tidewater.sinks import arrow_stream
from tidewater.sources import topics
from tidewater.streaming import landing, runner

AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def arrivals(spark, bodies, files=2):
    """Made-up messages as a stream of ``files`` micro-batches."""
    work = work_dir(configure(spark), "outputs")
    rows = [(None, None if b is None else bytearray(b), f"t{n % 2}", 0, n, AT, 0) for n, b in enumerate(bodies)]
    spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).repartition(files).write.parquet(f"{work}/in")
    return work, rows, topics.stream_archive(spark, f"{work}/in", files_per_trigger=1)


def test_arrow_files_of_failed_tasks_never_appear(spark, monkeypatch):
    monkeypatch.setattr(arrow_stream, "ROWS_PER_BATCH", 7)
    monkeypatch.setattr(arrow_stream, "ROWS_PER_FILE", 20)
    work, rows, stream = arrivals(spark, [b"", None, b"\xff"] * 30)
    once = qualified(spark, f"{work}/failed")

    def fail_once(batches):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(once)
        for batch in batches:
            yield batch
            if batch.num_rows and store.get_file_info(path).type == fs.FileType.NotFound:
                store.create_dir(path, recursive=True)
                raise RuntimeError("made to fail")

    restarts = arrow_stream.land_arrow(stream.repartition(2).mapInArrow(fail_once, stream.schema), f"{work}/arrow", f"{work}/checkpoint")
    found = arrow_stream.read_arrow_folder(spark, f"{work}/arrow", topics.MESSAGE_SCHEMA).collect()
    value = lambda v: None if v is None else bytes(v)
    assert restarts == 1 and sorted((r["offset"], r["topic"], value(r["value"]) or r["value"]) for r in found if r["value"]) == sorted(
        (r[4], r[2], value(r[1])) for r in rows if r[1])
    assert sorted(r["offset"] for r in found) == [*range(90)] and sum(r["value"] is None for r in found) == 30


def test_metrics_count_a_replayed_micro_batch_once(spark):
    work, _, stream = arrivals(spark, [b'{"a":1}', None, b"x", b' {"a":2,"a":3} ', b"[1]", b'{"\xff":1}', b'{"a":1}'])
    landing.land_with_metrics(stream, f"{work}/out", f"{work}/metrics", ["t0", "t1"], f"{work}/checkpoint", drill=runner.FailOnce(after_batch=1))
    log = runner.read_batches(spark, f"{work}/metrics").groupBy("topic").sum("accepted", "rejected", "tombstones", "accepted_bytes")
    assert {tuple(r) for r in log.collect()} == {("t0", 2, 2, 0, 14), ("t1", 1, 1, 1, 15)}
    assert spark.read.parquet(f"{work}/out").where("outcome = 'accepted'").count() == 3
