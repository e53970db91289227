"""Arrow IPC files from a stream: all files of a micro-batch appear together, or none do.

Tasks write outside the target folder.  Once all of them are done, their files are gathered
in one folder, which is then renamed to ``<target>/batch=<n>``.  So readers need no list of
valid files: a failed task's file never gets there, and a replayed micro-batch finds its
folder in place and adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidewater.session import configure, qualified
from tidewater.sinks.arrow import read_arrow
from tidewater.streaming import runner

ROWS_PER_BATCH, ROWS_PER_FILE = 5000, 100_000


@dataclass
class Written(WriterCommitMessage):
    """Complete files of one task, in the staging folder."""
    files: list[str] = field(default_factory=list)


class ArrowWriter(DataSourceStreamArrowWriter):
    def __init__(self, target: str) -> None:
        # Spark makes a writer for every task and commit, so all must know the same folder
        self.target, self.staging = target, f"{target}.staging"

    def _open(self, uri: str):
        from pyarrow import fs

        return fs.FileSystem.from_uri(uri)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = self._open(self.staging)
        store.create_dir(folder, recursive=True)
        done, out, held, sink = Written(), None, 0, None
        try:
            for batch in iterator:
                for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                    if out is None:
                        done.files.append(f"{uuid.uuid4().hex}.arrow")
                        sink = store.open_output_stream(f"{folder}/{done.files[-1]}")
                        out, held = pa.ipc.new_file(sink, batch.schema), 0
                    part = batch.slice(start, ROWS_PER_BATCH)
                    out.write_batch(part)
                    held += part.num_rows
                    if held >= ROWS_PER_FILE:
                        out.close()
                        sink.close()
                        out = None
            if out is not None:
                out.close()
                sink.close()
        except BaseException:
            if sink is not None and not sink.closed:
                sink.close()
            self._drop([done])
            raise
        return done

    def _drop(self, messages: list[Written | None]) -> None:
        store, folder = self._open(self.staging)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/{name}")

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        from pyarrow import fs

        store, target = self._open(self.target)
        final = f"{target}/batch={batchId}"
        if store.get_file_info(final).type != fs.FileType.NotFound:
            self._drop(messages)  # committed before a restart
            return
        _, folder = self._open(self.staging)
        ready = f"{folder}/batch={batchId}-{uuid.uuid4().hex}"
        store.create_dir(ready, recursive=True)
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{folder}/{name}", f"{ready}/{name}")
        store.create_dir(target, recursive=True)
        store.move(ready, final)

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self._drop(messages)


class ArrowFiles(DataSource):
    """Spark data source ``arrow_files``: a streaming sink for its option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "arrow_files"

    def streamWriter(self, schema: StructType, overwrite: bool) -> ArrowWriter:
        return ArrowWriter(self.options["path"])


def land_arrow(stream: DataFrame, target: str, checkpoint: str, name: str = "arrow_files", restarts: int = 3) -> int:
    """Write a stream's rows, all columns unchanged, as Arrow IPC files below ``target``."""
    spark = configure(stream.sparkSession)
    spark.dataSource.register(ArrowFiles)

    def start():
        return (stream.writeStream.format("arrow_files").queryName(name).option("checkpointLocation", checkpoint)
                .option("path", qualified(spark, target)).trigger(availableNow=True).start())

    return runner.run_to_completion(start, restarts)


def read_arrow_folder(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows of every ``.arrow`` file below ``target``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.arrow").option("recursiveFileLookup", "true")
             .load(target).select(F.regexp_replace("path", "^file:/+", "file:///").alias("path")))
    return read_arrow(files, schema)
