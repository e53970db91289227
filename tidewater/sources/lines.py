"""Scanning JSON-lines export files as text, one row per line.

Lines end at ``\\n``; a ``\\r`` right before it is removed, any other ``\\r``
stays in the text.  Line numbers come from a distributed count: each file split
counts its lines, a running sum over the splits of a file (a table with one
row per split) gives each split its first line number, and rows number
themselves from there.  No file is ever read by a single task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import drop_one_cr
from tidewater.session import checkpointed


UTF8_BOM = b"\xef\xbb\xbf"


def _file_heads(paths):
    """For each file path, whether its bytes start with a UTF-8 byte-order mark."""
    import pandas as pd
    from pyarrow import fs

    for pdf in paths:
        starts = []
        for path in pdf["_path"]:
            filesystem, local = fs.FileSystem.from_uri(path)
            with filesystem.open_input_stream(local) as stream:
                starts.append(stream.read(3) == UTF8_BOM)
        yield pd.DataFrame({"_path": pdf["_path"], "_bom": starts})


def scan_lines(spark: SparkSession, root: str, keep_cr: bool = False) -> DataFrame:
    """Every line of every file under ``root``: file_name (path relative to
    ``root``), line_no (1-based) and value.  Empty, blank, invalid and very
    long lines are all kept; a byte-order mark stays in the first line, and with
    ``keep_cr`` the carriage return of a CRLF line ending does too."""
    base = root.rstrip("/") + "/"
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(root)
           .select(F.col("value"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    raw = checkpointed(raw)
    splits = (raw.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # The line reader drops a byte-order mark at the start of a file; one
    # small job over the file list reads each file's first bytes to put it back.
    heads = raw.select("_path").distinct().mapInPandas(_file_heads, "_path string, _bom boolean")
    # the metadata's path is encoded like a URL, but for its plus signs
    path = F.url_decode(F.replace(F.regexp_replace(F.col("_path"), "^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    prefix = F.regexp_replace(F.lit(base), "^file:(//)?", "")
    line_no = F.col("_base") + F.col("_row") - F.col("_first_row") + 1
    value = F.when((line_no == 1) & F.col("_bom"), F.concat(F.lit("\ufeff"), F.col("value"))) \
        .otherwise(F.col("value"))
    return (raw.join(splits, ["_path", "_block"]).join(heads, "_path")
            .select(F.when(path.startswith(prefix), F.substring(path, F.length(prefix) + 1, 1 << 30))
                    .otherwise(path).alias("file_name"),
                    line_no.alias("line_no"),
                    (value if keep_cr else drop_one_cr(value)).alias("value")))
