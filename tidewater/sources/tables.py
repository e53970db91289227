"""Loading the audit tables that sit next to an archived topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure, table_path


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A table stored as a few large row groups scans in a few tasks, and every
    narrow step after the scan (decoding, parsing) would run in those tasks
    only.  Such scans get a round-robin repartition; a scan that already has
    enough splits, as any large table does, is left alone and costs no
    shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<base>/<name>.parquet``."""
    configure(spark)
    return spread(spark.read.parquet(table_path(base, name)))
