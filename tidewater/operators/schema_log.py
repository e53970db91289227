"""Schema evolution log: when a field first appears or its type widens.

Each partition is replayed in count batches.  The schema after batch ``b`` is
the merged type of every value seen in batches ``0..b``.  Merging types is
associative, commutative and idempotent, so that schema depends only on the
*distinct* value types seen so far and on the first batch each appeared in.
The job therefore reduces the records to one row per (partition, field,
value type) with its first batch and one sample value of that type (a grouped
aggregate, combined map-side), and runs the cumulative merge as a window over
those few rows per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.batching import with_batches
from tidewater.operators.records import field_values, records, spark_type_ddl

GROUP = ["topic", "partition"]


def schema_evolution_log(messages: DataFrame, batch_size: int = 5000) -> DataFrame:
    batched = with_batches(messages.select("topic", "partition", "offset", "value"), batch_size)
    recs = records(batched)
    per_batch = recs.groupBy(*GROUP, "batch_no").agg(F.count(F.lit(1)).alias("_recs"))
    so_far = Window.partitionBy(*GROUP).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    per_batch = per_batch.select(*GROUP, "batch_no",
                                 F.sum("_recs").over(so_far).alias("records_so_far"))

    values = field_values(recs, *GROUP, "batch_no")
    kinds = (values.groupBy(*GROUP, "field", F.schema_of_variant("v").alias("_t"))
             .agg(F.min("batch_no").alias("batch_no"), F.min_by("v", "batch_no").alias("_sample")))
    upto = Window.partitionBy(*GROUP, "field").orderBy("batch_no") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (kinds.select(*GROUP, "field", "batch_no",
                           F.expr("schema_of_variant_agg(_sample)").over(upto).alias("_vt"))
              .select(*GROUP, "field", "batch_no", spark_type_ddl(F.col("_vt")).alias("data_type"))
              .distinct())
    previous = Window.partitionBy(*GROUP, "field").orderBy("batch_no")
    changes = (merged.withColumn("_before", F.lag("data_type").over(previous))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("data_type"))))
    return (changes.join(per_batch, [*GROUP, "batch_no"])
            .select(*GROUP, "batch_no", "field", "data_type", "records_so_far"))
