"""Streams: same result however the input is cut, and across a failure and restart."""

from pyspark.sql import functions as F

from tests.replayed import counted, replay
from tidewater.operators.batching import with_batches
from tidewater.plans import audit, landing
from tidewater.session import configure, work_dir
from tidewater.sources import topics
from tidewater.streaming import aggregates, runner
from tidewater.streaming import landing as stream_landing


def _run(spark, stream, work, drill=None, mode="append"):
    out = f"{work}/out"
    log = []

    def write(df, b):
        runner.write_batch(df, out, b)

    def start():
        return (stream.writeStream.outputMode(mode).option("checkpointLocation", f"{work}/checkpoint")
                .trigger(availableNow=True)
                .foreachBatch(runner.for_each_batch(write, drill, log)).start())

    restarts = runner.run_to_completion(start, restarts=3, delay_ms=10)
    return spark.read.parquet(out).drop("batch_id"), log, restarts


def test_stream_count_batches_across_restart(spark, sf):
    configure(spark)
    msgs = audit.messages(spark, sf)
    work, stream = replay(spark, msgs, 4)
    drill = runner.FailOnce(after_batch=2)
    got, log, restarts = _run(spark, aggregates.count_positions(stream, 500), work, drill)
    assert restarts == 1 and log.count(2) == 2 and len(set(log)) >= 4
    expected = with_batches(msgs.select("topic", "partition", "offset"), 500)
    cols = ["topic", "partition", "offset", "batch_no", "position"]
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got.select(cols)).count() == 0


def test_dedupe_state_survives_restart(spark, sf):
    configure(spark)
    msgs = audit.messages(spark, sf)
    ids = landing.parsed_fields(msgs).where("_accepted").where(F.col("event_id").isNotNull())
    work, stream = replay(spark, msgs, 3)
    parsed = landing.parsed_fields(stream).where("_accepted").where(F.col("event_id").isNotNull())
    firsts = aggregates.first_seen(parsed.select("event_id", "topic", "partition", "offset"))
    got, log, _ = _run(spark, firsts, work, runner.FailOnce(after_batch=1))
    assert got.count() == got.select("event_id").distinct().count()
    assert got.select("event_id").distinct().count() == ids.select("event_id").distinct().count()


def test_fan_out_exactly_once(spark, sf):
    _, stream = replay(spark, audit.messages(spark, sf, ["beacon-raw"]))
    rows = {r.sink: (r.messages, r.distinct_positions) for r in landing.fan_out(spark, stream).collect()}
    raw = audit.messages(spark, sf, ["beacon-raw"]).count()
    assert rows == {"a": (raw, raw), "b": (raw, raw)}


def test_watermarked_windows_drop_only_late_records(spark, sf):
    from tidewater.plans import streams
    got = streams.stream_event_time_windows_watermarked(spark, replay(spark, audit.messages(spark, sf))[1])
    total = got.agg(F.sum("records")).first()[0]
    assert total > 0
    assert got.groupBy("topic", "window_start").count().where("count > 1").count() == 0


def test_ring_replaces_old_slots_across_micro_batches(spark):
    configure(spark)
    # Made-up messages for the test: one partition of 23 JSON objects, two non-objects.
    rows = [(None, ('{"event_id":"e%d","type":"t"}' % i).encode(), "t", 0, i * 2, None, 0) for i in range(23)]
    rows += [(None, b"[1]", "t", 0, 100, None, 0), (None, b"{bad", "t", 0, 101, None, 0)]
    msgs = spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    work, stream = replay(spark, msgs, 5)
    ring = landing.run_ring(spark, stream, work, size=5, slots=3)
    got = sorted({(r.batch_no, r.slot) for r in ring.collect()})
    assert got == [(2, 2), (3, 0), (4, 1)]
    assert ring.count() == 5 + 5 + 3
    assert spark.read.parquet(f"{work}/rejects").count() == 2
    # counters are stored, so no task has to hold a partition's messages to count them
    assert spark.read.parquet(f"{work}/counters").agg(F.max("seen")).first()[0] == 23


def test_the_ring_reads_each_message_once_and_keeps_odd_rows_apart(spark):
    configure(spark)
    # Made-up messages for the test: records with and without fields, one of them twice, and non-records.
    values = ['{"event_id":"a","type":"t"}', '{"event_id":null,"device_id":7}', "{}", "{}", None, "", "[1]", '{"a":1} x', "null"]
    offsets = [0, 1, 2, 2, 3, 4, 5, 6, 7]
    rows = [(None, v if v is None else bytearray(v.encode()), "t", 0, o, None, 0) for v, o in zip(values, offsets)]
    rows += [(None, bytearray(b"\xff"), "t", 0, 8, None, 0), (None, bytearray(b"{}"), "t", 1, 0, None, 0)]
    work, stream = replay(spark, spark.createDataFrame(rows, topics.MESSAGE_SCHEMA), 2)
    stream, passed = counted(stream)
    ring = landing.run_ring(spark, stream, work, size=3, slots=3)
    assert passed.value == len(rows)
    found = sorted(((r.partition, r.offset, r.batch_no, r.event_id, r.device_id, r.type) for r in ring.collect()), key=str)
    assert found == [(0, 0, 0, "a", None, "t"), (0, 1, 0, None, None, None), (0, 2, 0, None, None, None),
                     (0, 2, 1, None, None, None), (1, 0, 0, None, None, None)]
    rejects = {(r.offset, r.value) for r in spark.read.parquet(f"{work}/rejects").collect()}
    assert rejects == {(3, None), (4, ""), (5, "[1]"), (6, '{"a":1} x'), (7, "null"), (8, "\ufffd")}


def test_csv_landing_reads_each_message_once_and_rejects_odd_rows(spark):
    configure(spark)
    # Made-up messages for the test: records that fit the header, one of them twice, a record with another key, and non-records.
    values = ['{"a":1,"b":"x,y"}', '{"b":null}', "{}", "{}", '{"a":1,"c":2}', None, "", "[1]", '{"a":1} x', "null"]
    offsets = [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    rows = [(None, v if v is None else bytearray(v.encode()), "t", 0, o, None, 0) for v, o in zip(values, offsets)]
    rows.append((None, bytearray(b"\xff"), "t", None, None, None, 0))
    for header, lines in ((["a", "b"], [(0, '1,"x,y"'), (1, ","), (2, ","), (2, ",")]), ([], [(2, ""), (2, "")])):
        work = work_dir(spark, "csv")
        spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/in")
        stream, passed = counted(topics.stream_archive(spark, f"{work}/in"))
        stream_landing.land_csv(stream, header, f"{work}/csv", f"{work}/log", f"{work}/rejects", f"{work}/checkpoint")
        assert passed.value == len(rows)
        assert sorted((r.offset, r.csv_line) for r in runner.read_batches(spark, f"{work}/log").collect()) == lines
        texts = [(o, v) for v, o in zip(values, offsets) if o not in dict(lines)] + [(None, "\ufffd")]
        rejects = [(r.offset, r.value) for r in runner.read_batches(spark, f"{work}/rejects").collect()]
        assert sorted(rejects, key=str) == sorted(texts, key=str)


def test_hourly_active_devices_and_stream_dedupe(spark, sf):
    import datetime as dt
    import re
    from collections import defaultdict

    from tests.brute import record, rows
    from tidewater.plans import streams
    from tidewater.session import table_path

    got = {(r.topic, r.hour): (r.records, r.devices) for r in streams.hourly_active_devices(spark, sf).collect()}
    per_hour, devices, ids = defaultdict(int), defaultdict(set), set()
    for m in rows(table_path(sf, "beacon_messages")):
        rec = record(m["value"])
        if rec is None:
            continue
        if isinstance(rec.get("event_id"), str):
            ids.add(rec["event_id"])
        ts, dev = rec.get("ts"), rec.get("device_id")
        if isinstance(ts, int) and not isinstance(ts, bool):
            et = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
        elif isinstance(ts, str) and re.fullmatch(
                r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", ts):
            et = dt.datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        else:
            continue
        if not isinstance(dev, str):
            continue
        hour = et.replace(minute=0, second=0, microsecond=0)
        per_hour[(m["topic"], hour)] += 1
        devices[(m["topic"], hour)].add(dev)
    assert got == {k: (n, len(devices[k])) for k, n in per_hour.items()}

    firsts = streams.stream_dedupe_event_ids(spark, replay(spark, audit.messages(spark, sf))[1]).collect()
    assert sorted(r.event_id for r in firsts) == sorted(ids)


def test_unlanded_messages(spark, sf):
    from tests.brute import rows
    from tidewater.session import table_path

    landed = {(r["topic"], r["partition"], r["offset"]) for r in rows(table_path(sf, "landed_raw"))}
    expected = {(m["partition"], m["offset"]) for m in rows(table_path(sf, "beacon_messages"))
                if m["topic"] == "beacon-raw" and (m["topic"], m["partition"], m["offset"]) not in landed}
    got = [(r.partition, r.offset) for r in audit.unlanded_messages(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_progress_log_feeds_run_metrics(spark, sf):
    from tidewater.operators import progress

    configure(spark)
    msgs = audit.messages(spark, sf, ["beacon-v2"])
    work, stream = replay(spark, msgs, 3)
    log = f"{work}/progress"
    restarts = landing.stream_landing.land_exactly_once(
        stream.select("topic", "partition", "offset", "value"), f"{work}/out", f"{work}/cp",
        drill=runner.FailOnce(after_batch=1), progress_log=log)
    assert restarts == 1
    runs = progress.run_throughput(spark.read.parquet(log)).collect()
    assert len(runs) == 2
    metrics = progress.ingest_metrics(spark.read.parquet(log)).collect()[0]
    assert metrics.records_once == msgs.count() and metrics.records >= metrics.records_once


def test_watermark_drops_only_records_behind_it(spark):
    from tidewater.plans.streams import _records_with_time

    configure(spark)
    # Made-up events for the test, replayed as three offset ranges.  The first
    # range moves the watermark to 10:30, the second to 10:35.  Spark filters
    # late rows against the previous micro-batch's watermark, so the third
    # range meets a threshold of 10:30 or later however many empty
    # micro-batches fall between: 09:00 and 10:29 are dropped, 10:35 and
    # 10:46 are counted, and 11:00 stays in an open window.
    minutes = ["10:00", "10:10", "10:20", "10:30", "10:40",
               "10:41", "10:42", "10:43", "10:44", "10:45",
               "09:00", "10:35", "10:29", "11:00", "10:46"]
    rows = [(None, ('{"ts":"2025-03-01T%s:00Z"}' % m).encode(), "t", 0, i, None, 0)
            for i, m in enumerate(minutes)]
    msgs = spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    work, stream = replay(spark, msgs, 3)
    windows = aggregates.event_time_windows(_records_with_time(stream), "10 minutes")
    got, log, _ = _run(spark, windows, work)
    assert len(set(log)) >= 3
    starts = sorted(r.window_start.strftime("%H:%M") for r in got.collect())
    assert starts == ["10:00", "10:10", "10:20", "10:30", "10:35", "10:40", "10:41", "10:42", "10:43",
                      "10:44", "10:45", "10:46"]


def test_fail_mode_stops_on_a_bad_message(spark):
    import pytest
    from pyspark.errors import StreamingQueryException

    configure(spark)
    # Made-up messages for the test: one is not JSON on purpose.
    rows = [(None, b'{"event_id":"a"}', "t", 0, 0, None, 0), (None, b"{broken", "t", 0, 1, None, 0)]
    msgs = spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    work, stream = replay(spark, msgs, 1)
    with pytest.raises(StreamingQueryException, match="not a JSON object record: t/0/1"):
        landing.stream_landing.land_parsed(stream, f"{work}/out", f"{work}/rej", f"{work}/cp",
                                           on_error="fail")
    work, stream = replay(spark, msgs, 1)
    landing.stream_landing.land_parsed(stream, f"{work}/out", f"{work}/rej", f"{work}/cp")
    assert spark.read.parquet(f"{work}/out").count() == 1 and spark.read.parquet(f"{work}/rej").count() == 1


def test_recovery_jobs_replay_a_failed_micro_batch(spark, sf, monkeypatch):
    seen = []
    fire = runner.FailOnce.__call__

    def spy(self, batch_id):
        seen.append(batch_id)
        return fire(self, batch_id)

    monkeypatch.setattr(runner.FailOnce, "__call__", spy)
    for job in (landing.fan_out, landing.resume_after_stop):
        seen.clear()
        job(spark, replay(spark, audit.messages(spark, sf))[1]).collect()
        assert seen[:3] == [0, 1, 1] and len(seen) >= 4, (job.__name__, seen)
