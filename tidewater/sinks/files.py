"""File sinks with the options that make each format round-trip.

Every writer here is a plain DataFrame write, usable directly or inside a
streaming ``foreachBatch``; each task streams its rows into its own part
file, so nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options for CSV that keep values exactly: quotes doubled, outer spaces kept,
# empty strings distinct from nulls, multi-line values read back whole.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# The writer puts nothing for a null and "" for an empty string.  The reader
# maps an unquoted empty field to its null marker and a quoted one to the empty
# string; a marker that never occurs in data keeps the two apart.
CSV_READ = {**CSV_WRITE, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000null\u0000",
            "emptyValue": ""}

PARQUET_ROWS_PER_FILE = 100_000


def write_parquet(df: DataFrame, path: str, rows_per_file: int = PARQUET_ROWS_PER_FILE,
                  mode: str = "errorifexists") -> None:
    """Snappy Parquet, at most ``rows_per_file`` rows per file, no index column."""
    (df.write.mode(mode).option("compression", "snappy")
     .option("maxRecordsPerFile", rows_per_file).parquet(path))


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Each value followed by a newline, without escaping; nulls write nothing."""
    (df.where(F.col(column).isNotNull()).select(column)
     .write.mode(mode).option("lineSep", "\n").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines split at ``\\n`` only; a ``\\r`` stays part of its line."""
    return spark.read.option("lineSep", "\n").text(path).select("value")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def create_table(spark: SparkSession, name: str, columns: str, location: str,
                 partitioned_by: list[str] | None = None) -> None:
    """Declare a Parquet catalog table by DDL, if it does not exist yet."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{part} "
              f"LOCATION '{location}'")
