"""Arrow IPC export: one file per group of rows, written by the tasks themselves.

Rows are hash-partitioned by group and sorted within each task, so every task
sees each of its groups as one contiguous run.  A task writes a group's rows
to a temporary name in the target folder and renames it into place only when
the file is complete, so a reader never sees a half-written file and a retried
task simply replaces its own output.  Each task returns manifest rows (file,
group, row count); the files are read back by tasks again, from the manifest.

Groups must be bounded in size (count batches are), since one group is held
in memory while its file is written.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.session import qualified


def _filesystem(root: str):
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def _group_folder(names: list[str], key: tuple) -> str:
    return "/".join(f"{n}={v}" for n, v in zip(names[:-1], key[:-1]))


def export_arrow(df: DataFrame, out: str, group: list[str], order: str) -> DataFrame:
    """Write each ``group`` of ``df`` (sorted by ``order``) as ``<group>.arrow``;
    return the manifest: path, one column per group key (as text), rows."""
    manifest_schema = StructType([StructField("path", StringType())]
                                 + [StructField(g, StringType()) for g in group]
                                 + [StructField("rows", LongType())])
    columns, out = df.columns, qualified(df.sparkSession, out)

    def write(batches):
        filesystem, base = _filesystem(out)
        pending: list[pa.Table] = []
        pending_key = None

        def flush(tables, key):
            table = pa.concat_tables(tables).select(columns)
            folder = f"{base}/{_group_folder(group, key)}" if len(group) > 1 else base
            filesystem.create_dir(folder, recursive=True)
            final = f"{folder}/{group[-1]}={key[-1]}.arrow"
            temporary = f"{folder}/.{uuid.uuid4().hex}.arrow.tmp"
            with filesystem.open_output_stream(temporary) as sink:
                with pa.ipc.new_file(sink, table.schema) as ipc:
                    ipc.write_table(table)
            filesystem.move(temporary, final)
            return pa.RecordBatch.from_pylist(
                [{"path": final, **{g: str(v) for g, v in zip(group, key)}, "rows": table.num_rows}],
                schema=pa.schema([("path", pa.string())] + [(g, pa.string()) for g in group]
                                 + [("rows", pa.int64())]))

        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(*[table.column(g).to_pylist() for g in group]))
            start = 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    run = table.slice(start, i - start)
                    if pending_key is not None and keys[start] != pending_key:
                        yield flush(pending, pending_key)
                        pending = []
                    pending.append(run)
                    pending_key = keys[start]
                    start = i
        if pending:
            yield flush(pending, pending_key)

    arranged = df.repartition(*group).sortWithinPartitions(*group, order)
    return arranged.mapInArrow(write, manifest_schema)


def read_arrow(manifest: DataFrame, schema: StructType) -> DataFrame:
    """Rows of every file named in ``manifest.path``, read by the tasks."""

    def read(batches):
        from pyarrow import fs

        for batch in batches:
            for path in batch.column("path").to_pylist():
                filesystem, local = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
                with filesystem.open_input_file(local) as source:
                    table = pa.ipc.open_file(source).read_all()
                yield from table.select(schema.fieldNames()).to_batches()

    return manifest.select("path").repartition("path") \
        .mapInArrow(read, schema)
