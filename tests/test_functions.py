"""Small column helpers on edge inputs."""

from pyspark.sql import functions as F
from tidewater.functions.text import drop_one_cr, is_blank
from tidewater.operators.records import spark_type_ddl
from tidewater.session import configure


def _one(spark, values, expr, schema="v string"):
    configure(spark)
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r.out for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_drop_one_cr_and_blank(spark):
    assert _one(spark, ["a\r", "a\r\r", "a", "\r", "", "a\r\nb\r"], drop_one_cr) == \
        ["a", "a\r", "a", "", "", "a\r\nb"]
    assert _one(spark, ["", " \t\r\n", "\f", " x ", "\n\n"], is_blank) == [True, True, False, False, True]


def test_variant_types_become_spark_types(spark):
    cases = {
        "BIGINT": "bigint", "DECIMAL(5,2)": "double", "DECIMAL(23,0)": "bigint", "DOUBLE": "double",
        "VOID": "string", "VARIANT": "string", "BOOLEAN": "boolean", "STRING": "string",
        "OBJECT<a: BIGINT, b: ARRAY<DECIMAL(2,1)>>": "struct<a:bigint,b:array<double>>",
        "ARRAY<OBJECT<INT: STRING>>": "array<struct<INT:string>>",
        "OBJECT<>": "struct<>",
    }
    got = _one(spark, list(cases), spark_type_ddl)
    assert got == list(cases.values())


def test_simple_lower_casing():
    from tidewater.operators.records import simple_lower

    assert simple_lower("Type") == "type"
    assert simple_lower("İD") == "id"
    assert simple_lower("ΟΔΟΣ") == "οδοσ"
    assert simple_lower("ÉTÉ") == "été"
