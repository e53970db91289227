"""Running streaming jobs to completion, with restarts and exactly-once output.

Every landing job writes each micro-batch into its own folder
``<out>/batch_id=<id>`` with mode ``overwrite``.  Spark logs a micro-batch's
input offsets before running it and re-runs the same input after a failure,
so a replayed batch replaces its own earlier, partial output: the sink holds
every message exactly once even though ``foreachBatch`` itself is
at-least-once.  Readers see the folder through partition discovery.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

BatchFn = Callable[[DataFrame, int], None]


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, fmt: str = "parquet",
                options: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Replace the folder of one micro-batch with ``df``."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(out, batch_id))


def read_batches(spark: SparkSession, out: str, fmt: str = "parquet", schema=None,
                 options: dict | None = None) -> DataFrame:
    """Everything written by :func:`write_batch` under ``out``, without the batch column."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(out)
    return df.drop("batch_id") if "batch_id" in df.columns else df


class FailOnce:
    """Recovery drill: raise once, right after micro-batch ``after_batch`` has
    written its output and before Spark commits it.  The restarted query then
    re-runs that micro-batch, which must not duplicate anything."""

    def __init__(self, after_batch: int = 1):
        self.after_batch = after_batch
        self.fired = False

    def __call__(self, batch_id: int) -> None:
        if not self.fired and batch_id == self.after_batch:
            self.fired = True
            raise RuntimeError(f"recovery drill: stop after writing micro-batch {batch_id}")


def for_each_batch(fn: BatchFn, drill: FailOnce | None = None,
                   log: list | None = None) -> BatchFn:
    """Wrap a batch writer with an optional drill and a record of batch ids run."""

    def run(df: DataFrame, batch_id: int) -> None:
        if log is not None:
            log.append(batch_id)
        fn(df, batch_id)
        if drill is not None:
            drill(batch_id)

    return run


PROGRESS_SCHEMA = ("query_name string, run_id string, batch_id bigint, trigger_at timestamp, "
                   "num_input_rows bigint, duration_ms bigint")


class ProgressRows(StreamingQueryListener):
    """Collects a row per micro-batch of every query: the progress log layout that
    ``tidewater.operators.progress`` summarises.  A query itself remembers its last
    hundred micro-batches only."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        started = datetime.fromisoformat(p.timestamp.replace("Z", "+00:00"))
        self.rows.setdefault(str(p.runId), []).append(
            (p.name, str(p.runId), p.batchId, started, p.numInputRows, int(p.durationMs.get("triggerExecution", 0))))

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def of(self, query, patience_s: float = 30.0) -> list[tuple]:
        """All rows of a query that has stopped, once its last event has arrived."""
        run, until = str(query.runId), time.time() + patience_s
        while run not in self.ended and time.time() < until:
            time.sleep(0.05)
        return self.rows.pop(run, [])


def record_progress(query, progress_log: str | None, progress: ProgressRows) -> None:
    """Append the query's micro-batch progress to the table at ``progress_log``."""
    if not progress_log:
        return
    rows = progress.of(query)
    if rows:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").parquet(progress_log)


def run_to_completion(start: Callable[[], object], restarts: int = 3,
                      delay_ms: int = 1000, progress_log: str | None = None,
                      stop: Callable[[object], bool] | None = None, poll_s: float = 0.5) -> int:
    """Run a query until it ends by itself or ``stop(query)``, asked every ``poll_s``
    seconds, says so.  A failed query is restarted from its checkpoint up to
    ``restarts`` times, ``delay_ms`` apart.  Each start's micro-batches are
    appended to ``progress_log`` when given, a restart showing up as a new run
    id.  Returns the number of restarts used."""
    used, progress = 0, ProgressRows()
    streams = (SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()).streams
    if progress_log:
        streams.addListener(progress)
    try:
        while True:
            query = start()
            try:
                if stop is None:
                    query.awaitTermination()
                else:
                    while not query.awaitTermination(poll_s):
                        if stop(query):
                            query.stop()
                record_progress(query, progress_log, progress)
                return used
            except StreamingQueryException:
                record_progress(query, progress_log, progress)
                if used >= restarts:
                    raise
                used += 1
                time.sleep(delay_ms / 1000.0)
    finally:
        if progress_log:
            streams.removeListener(progress)


def land(stream: DataFrame, fn: BatchFn, checkpoint: str, name: str,
         drill: FailOnce | None = None, restarts: int = 3, delay_ms: int = 1000,
         log: list | None = None, progress_log: str | None = None,
         trigger: dict | None = None, stop: Callable[[object], bool] | None = None) -> int:
    """Run ``fn`` on every micro-batch of ``stream``.

    Without a ``trigger`` the query ends once it has caught up.  With one, such as
    ``{"processingTime": "10 seconds"}``, it runs on and takes up new messages as
    they arrive, until ``stop(query)`` is true.  A micro-batch that the stop cuts
    off runs again at the next start, so a stop loses and repeats nothing."""
    writer_fn = for_each_batch(fn, drill, log)

    def start():
        return (stream.writeStream.queryName(name)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(writer_fn).start())

    return run_to_completion(start, restarts, delay_ms, progress_log, stop)


def latest_version(df: DataFrame, key: list[str], version: str = "batch_id") -> DataFrame:
    """Rows of an update-mode log reduced to the newest version of each key."""
    newest = F.max_by(F.struct(*[c for c in df.columns if c not in key]), F.col(version))
    return df.groupBy(*key).agg(newest.alias("_v")).select(*key, "_v.*").drop(version)
