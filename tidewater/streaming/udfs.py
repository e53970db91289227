"""User code on records: one-to-one functions, stateful batch objects, sinks.

These are the hooks for logic that built-in expressions cannot state.  Each
runs inside the tasks on Arrow batches (or, for sinks, per task), so it scales
with the data and never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_records(column: Column, fn: Callable, return_type: str) -> Column:
    """Apply a one-to-one Python function with a declared output type to a
    column, vectorised through Arrow batches (nulls are passed through)."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return apply(column)


class BatchObject:
    """Interface of a user object run over the records of one task.

    ``map`` receives each Arrow batch as pandas and returns output frames;
    ``close`` runs once at the end of the task's input and may return more
    (for example a final partial buffer).  State lives for one task."""

    def map(self, pdf: pd.DataFrame) -> Iterable[pd.DataFrame]:
        raise NotImplementedError

    def close(self) -> Iterable[pd.DataFrame]:
        return ()


def map_batches(df: DataFrame, factory: Callable[[], BatchObject], schema: str) -> DataFrame:
    """Run a fresh object from ``factory`` over each task's records."""

    def run(batches: Iterator[pd.DataFrame]):
        obj = factory()
        for pdf in batches:
            yield from obj.map(pdf)
        yield from obj.close()

    return df.mapInPandas(run, schema)


class BufferSummary(BatchObject):
    """Buffers records and flushes every ``limit`` records and at the end,
    emitting one summary row per flush: rows and offset range per topic
    partition in the buffer.  The same shape as a buffering file writer."""

    def __init__(self, limit: int = 5000):
        self.limit = limit
        self.buffer: list[pd.DataFrame] = []
        self.size = 0
        self.flushes = 0

    def _flush(self) -> pd.DataFrame:
        rows = pd.concat(self.buffer, ignore_index=True)
        self.buffer, self.size = [], 0
        self.flushes += 1
        out = (rows.groupby(["topic", "partition"], as_index=False)
               .agg(rows=("offset", "size"), first_offset=("offset", "min"),
                    last_offset=("offset", "max")))
        out.insert(0, "flush", self.flushes)
        return out

    def map(self, pdf):
        while len(pdf):
            take = pdf.iloc[: self.limit - self.size]
            pdf = pdf.iloc[len(take):]
            self.buffer.append(take)
            self.size += len(take)
            if self.size >= self.limit:
                yield self._flush()

    def close(self):
        if self.size:
            yield self._flush()


BUFFER_SUMMARY_SCHEMA = ("flush long, topic string, partition int, rows long, "
                         "first_offset long, last_offset long")


class JsonLinesWriter:
    """A sink object with ``open``/``process``/``close`` per task and epoch:
    every row becomes one JSON line in a file named by partition and epoch.
    The file is written under a temporary name and renamed when the task
    closes without error, so a replayed epoch replaces its own file and
    readers never see a partial one.  Paths go through pyarrow's filesystem
    layer (local, HDFS or object stores)."""

    def __init__(self, folder: str):
        self.folder = folder
        self.stream = None
        self.fs = None
        self.path = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        self.fs, base = fs.FileSystem.from_uri(self.folder if "://" in self.folder
                                               else "file://" + self.folder)
        self.fs.create_dir(base, recursive=True)
        self.path = f"{base}/part-{epoch_id:08d}-{partition_id:05d}.jsonl"
        self.stream = self.fs.open_output_stream(self.path + ".tmp")
        return True

    def process(self, row) -> None:
        import json

        line = json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n"
        self.stream.write(line.encode("utf-8"))

    def close(self, error) -> None:
        if self.stream is not None:
            self.stream.close()
            if error is None:
                self.fs.move(self.path + ".tmp", self.path)
            else:
                self.fs.delete_file(self.path + ".tmp")
