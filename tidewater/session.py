"""Session settings and shared work folders.

Every job calls :func:`configure` once.  It pins the two settings that the
results depend on: UTC as the session time zone (time buckets and labels are
defined in UTC) and acceptance of repeated JSON object keys (RFC 8259 allows
them; the last value wins when a record is read).  It also bounds the batches in
which rows travel to Python workers: by Spark's default, batches of long texts take
64 MB, several times over in each worker.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _ship_by_value() -> None:
    # Python helpers of this package travel inside the pickled functions, so
    # executors need no installed copy of the package.
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package not in _SHIPPED:
        cloudpickle.register_pickle_by_value(package)
        _SHIPPED.append(package)


_SHIPPED: list = []


def configure(spark: SparkSession) -> SparkSession:
    _ship_by_value()
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without it
    gets a fresh private folder, set as the context's checkpoint folder so later
    calls share it; a cluster session without it is an error, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark would resolve it on this cluster."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return f"file://{full.removeprefix('file:')}" if full.startswith("file:/") and not full.startswith("file://") else full


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used wherever a plan is read twice and must give the same rows both
    times (numbering, staged parsing); a lost executor then costs a re-read of
    the checkpoint, not a recomputation that could differ."""
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Frames written inside this block free the files of their shuffles when written.

    Otherwise these stay on the executors' disks until the driver happens to collect
    garbage.  Meant for frames that are executed once, by that write."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")
