"""Maintenance of Parquet folders used as tables: compaction and upserts.

A rewrite never edits files in place.  The new contents are written to a
sibling folder first; then the old folder is renamed aside (kept, never
deleted, under ``<path>.replaced-<id>``) and the new folder renamed onto the
path.  Readers therefore see the old files or the new ones, never a mix.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.offsets import merge_into_landed
from tidewater.sinks.files import PARQUET_ROWS_PER_FILE


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    fs, root = _fs(spark, path)
    found, listing = 0, fs.listFiles(root, True)
    while listing.hasNext():
        if listing.next().getPath().getName().endswith(suffix):
            found += 1
    return found


def swap_in(spark: SparkSession, new_path: str, path: str) -> str:
    """Move ``new_path`` onto ``path``; the previous folder is kept aside.
    Returns where the previous folder now lives."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    aside = jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-{uuid.uuid4().hex[:12]}")
    if not fs.rename(target, aside):
        raise OSError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(new_path), target):
        fs.rename(aside, target)
        raise OSError(f"could not move {new_path} onto {path}")
    return aside.toString()


def rewrite(spark: SparkSession, df: DataFrame, path: str, files: int | None = None,
            rows_per_file: int = PARQUET_ROWS_PER_FILE) -> None:
    """Write ``df`` as the new contents of the table folder ``path``.

    ``df`` may read ``path`` itself: it is written completely to a sibling
    folder before anything at ``path`` moves."""
    staged = f"{path}.staged-{uuid.uuid4().hex[:12]}"
    out = df.repartition(files) if files else df
    (out.write.mode("errorifexists").option("compression", "snappy")
     .option("maxRecordsPerFile", rows_per_file).parquet(staged))
    swap_in(spark, staged, path)


def compact(spark: SparkSession, path: str, rows_per_file: int = PARQUET_ROWS_PER_FILE) -> None:
    """Rewrite a table's small files into files of at most ``rows_per_file``
    rows, as few as that allows; rows, repeats included, stay the same."""
    table = spark.read.parquet(path)
    rows = table.count()
    rewrite(spark, table, path, files=max(1, math.ceil(rows / rows_per_file)),
            rows_per_file=rows_per_file)


def merge_landed(spark: SparkSession, path: str, messages: DataFrame, run_time) -> None:
    """Upsert ``messages`` into the landing table at ``path``: one row per
    position, rows already landed kept, new positions under the next batch."""
    landed = spark.read.parquet(path)
    rewrite(spark, merge_into_landed(landed, messages, run_time), path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


__all__ = ["compact", "merge_landed", "rewrite", "swap_in", "count_files", "read_table", "F"]
