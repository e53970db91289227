"""Landing streams of topic rows: the jobs a consumer runs continuously.

Every function takes a streaming DataFrame in the topic layout (from a live
broker or an archive), target folders and a checkpoint folder, runs until
the available input is landed, restarting from the checkpoint after a
failure, and leaves each message exactly once in every output.  With a
``trigger`` and ``stop`` (see :func:`tidewater.streaming.runner.land`) it runs
on instead and takes up new messages until it is asked to stop.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewater.functions.csv import header_line, with_csv_line
from tidewater.functions.json import extract, with_record
from tidewater.functions.text import decode_utf8
from tidewater.operators import records as rec_ops
from tidewater.operators.batching import batch_of
from tidewater.sinks import arrow
from tidewater.sinks.files import PARQUET_ROWS_PER_FILE
from tidewater.sinks.objects import put_objects
from tidewater.sources.tables import spread
from tidewater.streaming import runner
from tidewater.streaming.live import number_on
from tidewater.session import checkpointed

LANDED_COLUMNS = ["topic", "partition", "offset", "event_id", "device_id", "type", "site", "ts",
                  "rssi", "battery", "k"]
LANDED_FIELDS = {name: rec_ops.BEACON_FIELDS[name]
                 for name in ["event_id", "device_id", "type", "site", "ts", "rssi", "battery", "k"]}


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def rejected(df: DataFrame) -> DataFrame:
    """Position and leniently decoded text of messages, for a rejects output."""
    return df.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


def parsed_fields(df: DataFrame) -> DataFrame:
    """Messages with the landed beacon columns and ``_accepted`` (a record);
    the columns are null for messages that are not records."""
    staged = with_record(df.select("topic", "partition", "offset", "value"))
    return extract(staged.withColumn("_accepted", F.col("_rec").isNotNull()), "_rec", LANDED_FIELDS) \
        .drop("_text", "_valid", "_rec")


def land_exactly_once(stream: DataFrame, out: str, checkpoint: str, name: str | None = None,
                      drill: runner.FailOnce | None = None, log: list | None = None,
                      progress_log: str | None = None, **how) -> int:
    """Land rows as they are, each micro-batch replacing its own folder."""
    return runner.land(stream, lambda df, b: runner.write_batch(df, out, b), checkpoint,
                       name or _name("land"), drill=drill, log=log, progress_log=progress_log, **how)


def fan_out_to(stream: DataFrame, sinks: dict[str, str], checkpoint: str, name: str | None = None,
               drill: runner.FailOnce | None = None, **how) -> int:
    """One read of the stream per micro-batch, written to every sink folder."""

    def each(df, batch_id):
        df.persist()
        try:
            for path in sinks.values():
                runner.write_batch(df, path, batch_id)
        finally:
            df.unpersist()

    return runner.land(stream, each, checkpoint, name or _name("fan_out"), drill=drill, **how)


def fail_on_rejects(parsed: DataFrame) -> DataFrame:
    """Make any message that is not a record fail the task that meets it,
    naming its position; records pass through unchanged."""
    where = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"),
                        F.col("offset").cast("string"))
    check = F.when(~F.col("_accepted"),
                   F.raise_error(F.concat(F.lit("message is not a JSON object record: "), where)))
    return parsed.withColumn("_accepted", F.coalesce(check.cast("boolean"), F.col("_accepted")))


def land_parsed(stream: DataFrame, out: str, rejects: str, checkpoint: str,
                name: str | None = None, drill: runner.FailOnce | None = None,
                progress_log: str | None = None, on_error: str = "reject", **how) -> int:
    """Valid object messages landed as Snappy Parquet (at most 100,000 rows
    per file) with the beacon columns.  With ``on_error="reject"`` other
    messages go to ``rejects``; with ``"fail"`` the first one stops the query
    (it is retried from its checkpoint, then fails for good)."""
    if on_error not in ("reject", "fail"):
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")

    def write(df, batch_id):
        parsed = parsed_fields(df)
        if on_error == "fail":
            parsed = fail_on_rejects(parsed)
        parsed = parsed.persist()
        try:
            runner.write_batch(parsed.where("_accepted").select(*LANDED_COLUMNS), out, batch_id,
                               options={"compression": "snappy",
                                        "maxRecordsPerFile": PARQUET_ROWS_PER_FILE})
            runner.write_batch(rejected(parsed.where(~F.col("_accepted"))), rejects, batch_id)
        finally:
            parsed.unpersist()

    return runner.land(stream, write, checkpoint, name or _name("land_parsed"), drill=drill,
                       progress_log=progress_log, **how)


OUTCOMES = ["accepted", "rejected", "tombstone"]


def land_with_metrics(stream: DataFrame, out: str, metrics: str, topics: list[str], checkpoint: str,
                      name: str | None = None, **how) -> int:
    """Land every message below ``out/batch_id=<n>/outcome=<accepted, rejected or tombstone>`` and
    log each micro-batch's figures as soon as it is written.

    The figures are observed while the messages are written, so they cost no second pass.
    ``metrics`` gets a row per micro-batch and topic of ``topics``: counts, bytes of accepted
    values, seconds, records per second and seconds per record.  A replayed micro-batch
    replaces its own rows."""
    def write(df, batch_id):
        staged = with_record(df.select("topic", "partition", "offset", "value"))
        outcome = F.when(F.col("value").isNull(), "tombstone").when(F.col("_rec").isNotNull(), "accepted").otherwise("rejected")
        judged = staged.select("topic", "partition", "offset", decode_utf8("value").alias("text"), outcome.alias("outcome"),
                               F.octet_length("value").alias("_bytes"))
        seen, counts = Observation(), []
        for n, topic in enumerate(topics):
            own = lambda value, case=F.lit(True): F.coalesce(F.sum(F.when((F.col("topic") == topic) & case, value)), F.lit(0)).cast("long")
            counts += [own(F.lit(1), F.col("outcome") == x).alias(f"{x}_{n}") for x in OUTCOMES]
            counts.append(own(F.col("_bytes"), F.col("outcome") == "accepted").alias(f"bytes_{n}"))
        started = time.time()
        runner.write_batch(judged.observe(seen, *counts).drop("_bytes"), out, batch_id, partition_by=["outcome"])
        seconds, found = time.time() - started, seen.get
        records = sum(v for k, v in found.items() if not k.startswith("bytes"))
        rows = [(topic, *(found[f"{x}_{n}"] for x in (*OUTCOMES, "bytes")), seconds, records / seconds, seconds / records if records else None)
                for n, topic in enumerate(topics)]
        log = stream.sparkSession.createDataFrame(rows, "topic string, accepted long, rejected long, tombstones long, accepted_bytes long, "
                                                        "seconds double, records_per_second double, seconds_per_record double")
        runner.write_batch(log.coalesce(1), metrics, batch_id)

    return runner.land(stream, write, checkpoint, name or _name("metered"), **how)


def land_into_table(spark: SparkSession, stream: DataFrame, table: str, location: str,
                    checkpoint: str) -> None:
    """Declare a one-column Parquet table by DDL (if absent), expose the stream
    as a temporary view, and insert its text through the table sink."""
    from tidewater.sinks.files import create_table

    create_table(spark, table, "value STRING", location)
    view = _name("stream_view")
    stream.createOrReplaceTempView(view)
    cast = spark.sql(f"SELECT make_valid_utf8(CAST(value AS STRING)) AS value FROM {view}")

    def start():
        return (cast.writeStream.queryName(_name(table)).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).toTable(table))

    runner.run_to_completion(start)


def land_objects(stream: DataFrame, objects: str, log: str, rejects: str, checkpoint: str,
                 name: str | None = None, **how) -> int:
    """Each valid message re-serialised compactly and stored as one object in
    a folder named ``beacon_<epoch seconds>.txt``; a log row per object.

    An object's name holds its message's position, so a replayed micro-batch
    replaces its own objects."""
    from tidewater.operators.validate import with_validity

    def write(df, batch_id):
        checked = with_validity(spread(df)).persist()
        try:
            labelled = rec_ops.normalize(checked.where("_valid").drop("_text", "_valid"), "topic", "partition", "offset", "timestamp")
            seconds = F.unix_seconds("timestamp")
            labelled = labelled.select(
                "topic", "partition", "offset", seconds.alias("label"),
                F.concat(F.lit("beacon_"), seconds.cast("string"), F.lit(".txt")).alias("object_name"),
                F.col("normalized").alias("body"))
            # copies of a message share an object; other texts at the same position don't
            position = F.concat_ws("-", "topic", "partition", "offset", F.hex(F.crc32("body")))
            stored = put_objects(labelled.withColumn("_name", position), objects, "object_name", "body", "_name")
            runner.write_batch(stored.select(labelled.columns), log, batch_id)
            runner.write_batch(rejected(checked.where(~F.col("_valid"))), rejects, batch_id)
        finally:
            checked.unpersist()

    return runner.land(stream, write, checkpoint, name or _name("objects"), **how)


def _printer(rows):
    for row in rows:
        print(row.value)


def print_batch(df: DataFrame) -> None:
    """Print every row's ``value`` from the tasks that hold it."""
    df.foreachPartition(_printer)


def land_text(stream: DataFrame, text: str, log: str, checkpoint: str, name: str | None = None,
              echo: bool = True, **how) -> dict:
    """One read feeding the console and a text file: each non-null message is
    printed and appended as a line.  Returns run metrics: records, seconds,
    records per second and seconds per record (None when a divisor is 0)."""
    decoded = stream.where(F.col("value").isNotNull()).select(decode_utf8("value").alias("value"))
    counted = []

    def write(df, batch_id):
        df.persist()
        try:
            if echo:
                print_batch(df)
            runner.write_batch(df, text, batch_id, fmt="text", options={"lineSep": "\n"})
            runner.write_batch(df, log, batch_id)
        finally:
            df.unpersist()

    started = time.time()
    runner.land(decoded, write, checkpoint, name or _name("text"), log=counted, **how)
    seconds = time.time() - started
    records = df_count(stream.sparkSession, log)
    return {"records": records, "seconds": seconds,
            "records_per_second": records / seconds if seconds else None,
            "seconds_per_record": seconds / records if records else None}


def df_count(spark: SparkSession, folder: str) -> int:
    """Rows landed under a folder of micro-batch outputs (one scalar)."""
    try:
        return runner.read_batches(spark, folder).count()
    except AnalysisException:  # nothing was landed, so the folder was never created
        return 0


def first_record_keys(records_df: DataFrame) -> list[str]:
    """Keys of the record with the least (partition, offset): the CSV header.
    Only that one short list reaches the driver."""
    first = (records_df.select(F.struct("partition", "offset").alias("_p"),
                               F.array_distinct(F.json_object_keys("_text")).alias("keys"))
             .agg(F.min_by("keys", "_p").alias("keys")).first())
    return list(first["keys"] or [])


def aligned_lines(records_df: DataFrame, header: list[str], quote_empty: bool = False) -> DataFrame:
    """Records as CSV lines in ``header`` order, flagged ``_fits`` when they
    have no key outside the header."""
    keys = F.array_distinct(F.json_object_keys("_text"))
    outside = F.array_except(keys, F.array(*[F.lit(h) for h in header])) if header else keys
    lined = with_csv_line(records_df.select("topic", "partition", "offset", "value", "_rec", "_text"),
                          "_rec", "_text", header, quote_empty=quote_empty)
    return lined.select("topic", "partition", "offset", "value", (F.size(outside) == 0).alias("_fits"),
                        "csv_line")


def write_csv_parts(lines: DataFrame, out: str, header: list[str], batch_id: int | None = None) -> None:
    """Write CSV lines as text part files that each begin with the header line."""
    head = header_line(header)

    def with_header(batches):
        import pandas as pd

        first = True
        for pdf in batches:
            if first and len(pdf):
                pdf = pd.concat([pd.DataFrame({"csv_line": [head]}), pdf], ignore_index=True)
                first = False
            yield pdf

    parts = lines.select("csv_line").mapInPandas(with_header, "csv_line string")
    target = runner.batch_folder(out, batch_id) if batch_id is not None else out
    parts.write.mode("overwrite" if batch_id is not None else "append") \
        .option("lineSep", "\n").text(target)


def land_csv(stream: DataFrame, header: list[str], out: str, log: str, rejects: str,
             checkpoint: str, name: str | None = None, quote_empty: bool = False, **how) -> int:
    """Records landed as CSV part files that each start with ``header``, values
    aligned by key name; non-records and records with other keys rejected."""

    def write(df, batch_id):
        staged = with_record(df)
        # a message that is no record goes along without a text, and so fits no header
        text = F.when(F.col("_rec").isNotNull(), F.col("_text"))
        lines = (aligned_lines(staged.withColumn("_text", text), header, quote_empty)
                 .withColumn("_fits", F.coalesce("_fits", F.lit(False)))
                 .withColumn("value", F.when(~F.col("_fits"), F.col("value"))).persist())
        try:
            good = lines.where("_fits")
            write_csv_parts(good, out, header, batch_id)
            runner.write_batch(good.select("partition", "offset", "csv_line"), log, batch_id)
            runner.write_batch(rejected(lines.where(~F.col("_fits"))), rejects, batch_id)
        finally:
            lines.unpersist()

    return runner.land(stream, write, checkpoint, name or _name("csv"), **how)


def append_csv(stream: DataFrame, dataset: str, log: str, rejects: str, checkpoint: str, name: str = "appended", **how) -> int:
    """Append a stream's records to an existing CSV dataset, aligned to its header.

    Each micro-batch has a folder of its own below ``<dataset>/<name>``, so a replay replaces
    its own files and those of other writers stay as they are."""
    from tidewater.sinks.csv_datasets import read_header

    header = read_header(stream.sparkSession, dataset)
    return land_csv(stream, header, f"{dataset}/{name}", log, rejects, checkpoint, quote_empty=True, **how)


RING_SIZE, RING_SLOTS = 5000, 100
RING_FIELDS = ["event_id", "device_id", "type"]


def land_ring_batch(spark: SparkSession, rows: DataFrame, work: str, batch_id: int,
                    slots: int = RING_SLOTS) -> None:
    """Land one micro-batch of numbered records into the ring.

    Rows are first staged under their count batch and micro-batch
    (``staged/topic=/partition=/batch_no=/batch_id=``); a dynamic overwrite
    replaces any earlier attempt of the same micro-batch.  Every count batch
    this micro-batch touched is then rebuilt from all its staged rows, since a
    count batch can span micro-batches, reading only those batches' folders,
    and written to slot ``batch_no mod slots`` of its partition: a dynamic
    partition overwrite replaces exactly the touched slots, as Parquet, and
    the Arrow IPC export replaces their files."""
    # Of the batches that share a slot only the newest is written: at most one
    # batch for each slot of each topic partition, however large the micro-batch.
    seen = rows.select("topic", "partition", "batch_no").distinct()
    newest = seen.groupBy("topic", "partition").agg(F.max("batch_no").alias("newest"))
    touched = seen.join(newest, ["topic", "partition"]).where(F.col("batch_no") > F.col("newest") - slots).collect()
    if not touched:
        return
    rows = (rows.join(F.broadcast(newest), ["topic", "partition"])
            .where(F.col("batch_no") > F.col("newest") - slots).drop("newest"))
    staged = f"{work}/staged"
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "partition", "batch_no", "batch_id").parquet(staged))
    folders = [f"{staged}/topic={t.topic}/partition={t.partition}/batch_no={t.batch_no}" for t in touched]
    layout = StructType([f for f in rows.schema.fields if f.name not in ("topic", "partition", "batch_no")]
                        + [StructField("topic", StringType()), StructField("partition", IntegerType()),
                           StructField("batch_no", LongType()), StructField("batch_id", LongType())])
    history = spark.read.schema(layout).option("basePath", staged).parquet(*folders).drop("batch_id")
    rebuilt = history.withColumn("slot", F.pmod(F.col("batch_no"), F.lit(slots)).cast("int"))
    rebuilt = checkpointed(rebuilt)
    (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "partition", "slot").parquet(f"{work}/ring_parquet"))
    arrow.export_arrow(rebuilt.select("topic", "partition", "slot", "offset", "batch_no", *RING_FIELDS),
                       f"{work}/ring_arrow", ["topic", "partition", "slot"], "offset") \
        .write.mode("overwrite").parquet(runner.batch_folder(f"{work}/ring_arrow_manifest", batch_id))


def run_ring(spark: SparkSession, stream: DataFrame, work: str, size: int = RING_SIZE,
             slots: int = RING_SLOTS) -> DataFrame:
    """Land a message stream into a ring of count batches under ``work``.

    Records are numbered per partition by a stored counter, cut into
    batches of ``size``, and each batch lands in slot ``batch_no mod slots``,
    replacing the older batch there; non-records go to ``work/rejects``.
    Returns the ring's Parquet contents."""
    fields = {n: rec_ops.BEACON_FIELDS[n] for n in RING_FIELDS}

    def write(df, batch_id):
        staged = with_record(df).withColumn("_accepted", F.col("_rec").isNotNull())
        rejected_value = F.when(~F.col("_accepted"), F.col("value")).alias("value")
        # numbering reads its input twice and the rejects once more; what they need of a message is small
        parsed = (extract(staged, "_rec", fields)
                  .select("topic", "partition", "offset", "_accepted", rejected_value, *RING_FIELDS).persist(StorageLevel.DISK_ONLY))
        try:
            recs = parsed.where("_accepted").select("topic", "partition", "offset", *RING_FIELDS)
            numbered = number_on(recs, batch_id, f"{work}/counters")
            land_ring_batch(spark, numbered.withColumn("batch_no", batch_of("n", size)).drop("n"), work, batch_id, slots)
            runner.write_batch(rejected(parsed.where(~F.col("_accepted"))), f"{work}/rejects", batch_id)
        finally:
            parsed.unpersist()

    runner.land(stream, write, f"{work}/checkpoint", _name("ring"))
    # a topic without records leaves no folder; this adds one without rows
    layout = spark.createDataFrame([], "offset long, batch_no long, " + ", ".join(f"{n} string" for n in RING_FIELDS)
                                   + ", topic string, partition int, slot int")
    layout.write.mode("append").partitionBy("topic", "partition", "slot").parquet(f"{work}/ring_parquet")
    return spark.read.schema(layout.schema).parquet(f"{work}/ring_parquet").select(
        "topic", "partition", "offset", F.col("batch_no").cast("bigint").alias("batch_no"),
        F.col("slot").cast("int").alias("slot"), *RING_FIELDS)
