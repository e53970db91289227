"""Records of any schema as one typed table.

The schema is the union of all records' keys: types are merged as an aggregate, level by
level inside nested objects, so every record counts and only the schema reaches Spark's
driver.  Keys that differ in case stay apart, which needs ``spark.sql.caseSensitive``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

from tidewater.functions.exact_json import kind_probe, mark, unmark, value_text
from tidewater.operators.records import spark_type_ddl


def _without_empty(kind: DataType) -> DataType | None:
    """Objects that never hold a key have no column."""
    if not isinstance(kind, StructType):
        return kind
    fields = [(f.name, _without_empty(f.dataType)) for f in kind]
    kept = [StructField(name, own) for name, own in fields if own is not None]
    return StructType(kept) if kept else None


def merged_schema(records: DataFrame, text: str = "_text") -> StructType:
    """One schema for all records: a struct for paths that hold only objects, bigint, double,
    boolean or an array where all values are such, and string for anything else."""
    merged = records.select(kind_probe(text).alias("_probe")).agg(F.expr("schema_of_variant_agg(_probe)").alias("kind"))
    ddl = merged.select(spark_type_ddl(F.col("kind"))).first()[0]
    found = DataType.fromDDL(ddl) if ddl and ddl.startswith("struct<") and ddl != "struct<>" else StructType()
    return _without_empty(found) or StructType()


def _as_text(kind: DataType) -> DataType:
    return StructType([StructField(f.name, _as_text(f.dataType)) for f in kind]) if isinstance(kind, StructType) else StringType()


def _typed(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value.getField(f.name), f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, ArrayType):
        return unmark(value)
    if isinstance(kind, BooleanType):
        return value == "true"
    return value_text(value).cast(kind)


def typed_record(text, schema: StructType) -> Column:
    """A record text as a struct of ``schema``; arrays are kept as compact JSON.

    The parsed text is the element of an array, so that it is parsed once, not once a field."""
    return F.transform(F.array(F.from_json(mark(text), _as_text(schema))), lambda parsed: _typed(parsed, schema))[0]


def leaves(schema: StructType, path: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], str]]:
    """(path, type) of every column that holds values."""
    found = []
    for field in schema:
        own = (*path, field.name)
        found += leaves(field.dataType, own) if isinstance(field.dataType, StructType) else [
            (own, "array" if isinstance(field.dataType, ArrayType) else field.dataType.simpleString())]
    return found


def leaf_rows(table: DataFrame, schema: StructType, record: str = "record") -> DataFrame:
    """A row per record and value: its path, type, and text or (for doubles) number."""
    def cell(path: tuple[str, ...], kind: str) -> Column:
        value = F.col(record)
        for name in path:
            value = value.getField(name)
        double = kind == "double"
        return F.struct(F.array(*map(F.lit, path)).alias("path"), F.lit(kind).alias("data_type"),
                        (F.lit(None) if double else value).cast("string").alias("text"), (value if double else F.lit(None)).cast("double").alias("number"))

    cells = [cell(path, kind) for path, kind in leaves(schema)]
    none = F.array().cast("array<struct<path:array<string>,data_type:string,text:string,number:double>>")
    return (table.select("topic", "partition", "offset", F.inline(F.array(*cells) if cells else none))
            .where("text is not null or number is not null"))
