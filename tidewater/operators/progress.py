"""Run metrics from the micro-batch progress log of the landing jobs.

Throughput is records over processing seconds; "seconds per record" is its
inverse.  A ratio is null when its divisor is zero.  The duration model is an
ordinary least-squares line per job, computed from sums in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_metrics(progress: DataFrame) -> DataFrame:
    """Per job: batches, records (replays counted each time they ran), records
    counting each batch once (its latest run), seconds, and both rates."""
    once = (progress.groupBy("query_name", "batch_id")
            .agg(F.max_by("num_input_rows", F.struct("trigger_at", "run_id")).alias("_rows_once"))
            .groupBy("query_name").agg(F.sum("_rows_once").alias("records_once")))
    totals = progress.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").alias("records"),
        (F.sum("duration_ms") / F.lit(1000.0)).alias("seconds"))
    return (totals.join(once, "query_name")
            .select("query_name", "batches", "records", "records_once", "seconds",
                    F.try_divide(F.col("records"), F.col("seconds")).alias("records_per_second"),
                    F.try_divide(F.col("seconds"), F.col("records")).alias("seconds_per_record")))


def run_throughput(progress: DataFrame) -> DataFrame:
    """Per start of each job: time span, batches, records, seconds, throughput."""
    runs = progress.groupBy("query_name", "run_id").agg(
        F.min("trigger_at").alias("first_trigger"), F.max("trigger_at").alias("last_trigger"),
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.sum("num_input_rows").alias("records"),
        (F.sum("duration_ms") / F.lit(1000.0)).alias("seconds"))
    return runs.withColumn("records_per_second", F.try_divide(F.col("records"), F.col("seconds")))


def replayed_batches(progress: DataFrame) -> DataFrame:
    """Micro-batches that ran more than once, and whether every run read the same rows."""
    return (progress.groupBy("query_name", "batch_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.countDistinct("run_id").alias("runs"),
        F.min("trigger_at").alias("first_trigger"), F.max("trigger_at").alias("last_trigger"),
        (F.min("num_input_rows") == F.max("num_input_rows")).alias("same_input"))
        .where(F.col("executions") > 1))


def duration_model(progress: DataFrame) -> DataFrame:
    """Least-squares fit duration_ms = intercept_ms + ms_per_row * rows per job,
    over batches with input; jobs with fewer than two distinct row counts get
    no fit.  Sums are taken about each job's means, which keeps the arithmetic
    stable for large counts."""
    busy = progress.where(F.col("num_input_rows") > 0).select(
        "query_name", F.col("num_input_rows").cast("double").alias("x"),
        F.col("duration_ms").cast("double").alias("y"))
    stats = busy.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("batches"),
        F.countDistinct("x").alias("_xs"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    slope = F.col("_cxy") / F.col("_vx")
    fitted = stats.where(F.col("_xs") >= 2).withColumn("ms_per_row", slope)
    # With constant durations every fit is exact: r2 is 1 by convention.
    r2 = F.when(F.col("_vy") > 0, F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy"))) \
        .otherwise(F.lit(1.0))
    return fitted.select("query_name", "batches",
                         (F.col("_my") - F.col("ms_per_row") * F.col("_mx")).alias("intercept_ms"),
                         "ms_per_row", r2.alias("r2"))


def slow_batch_outliers(progress: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Batches slower than their job's fitted duration by more than
    ``z_threshold`` times the root mean square residual."""
    fit = duration_model(progress).select("query_name", "intercept_ms", "ms_per_row")
    busy = progress.where(F.col("num_input_rows") > 0).join(fit, "query_name")
    predicted = F.col("intercept_ms") + F.col("ms_per_row") * F.col("num_input_rows")
    scored = busy.withColumn("predicted_ms", predicted).withColumn(
        "_residual", F.col("duration_ms") - F.col("predicted_ms"))
    sigma = scored.groupBy("query_name").agg(F.sqrt(F.avg(F.pow("_residual", 2))).alias("_sigma"))
    return (scored.join(sigma, "query_name")
            .where((F.col("_sigma") > 0) & (F.col("_residual") > z_threshold * F.col("_sigma")))
            .select("query_name", "run_id", "batch_id", "duration_ms", "predicted_ms",
                    (F.col("_residual") / F.col("_sigma")).alias("z")))
