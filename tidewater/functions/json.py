"""Strict JSON checks and typed field access, all as built-in Spark expressions.

Validity follows RFC 8259: the whole text must be exactly one JSON value, with
only JSON white space around it.  Spark's ``try_parse_json`` reads the first
value and ignores anything after it, so one parse cannot tell ``{"a":1}`` from
``{"a":1} x``.  Parsing the text inside two different wrappers closes that gap:

* ``[`` text ``]`` fails on a stray closing brace, an unbalanced bracket or
  any text that is not a JSON value at all, and
* ``{"v":`` text ``}`` fails on a second value, a list separated by commas or
  a stray closing bracket.

A text is valid exactly when both wrappers parse.  The first wrapper also
yields the parsed value as element 0 of a one-element array, so a valid
message costs two parses and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import JSON_WS_CLASS, strict_text

INTEGRAL_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_list(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _in_object(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def is_json_text(text) -> Column:
    """True when the string is exactly one RFC 8259 JSON value; false for null."""
    t = _col(text)
    return F.coalesce(_in_list(t).isNotNull() & _in_object(t).isNotNull(), F.lit(False))


def json_text_value(text) -> Column:
    """The parsed value (a VARIANT) of a string that is exactly one JSON value,
    else SQL null.  A JSON ``null`` gives a variant null, not SQL null."""
    t = _col(text)
    listed = _in_list(t)
    return F.when(listed.isNotNull() & _in_object(t).isNotNull(),
                  F.variant_get(listed, "$[0]", "variant"))


def with_json(df, text: str = "_text") -> DataFrame:
    """Add ``_valid`` (the text is exactly one JSON value) and ``_json`` (its
    VARIANT, SQL null when not valid).

    Both wrapper parses run once per row inside a generator.  A later filter
    on ``_valid`` or ``_json`` cannot be pushed below a generator, so Spark
    never re-evaluates the parses to filter first and project after."""
    t = F.col(text)
    parsed = df.select("*", F.inline(F.array(F.struct(
        _in_list(t).alias("_listed"), _in_object(t).isNotNull().alias("_wrapped")))))
    valid = F.coalesce(F.col("_listed").isNotNull() & F.col("_wrapped"), F.lit(False))
    return (parsed.withColumn("_valid", valid)
            .withColumn("_json", F.when(F.col("_valid"), F.variant_get("_listed", "$[0]", "variant")))
            .drop("_listed", "_wrapped"))


def with_record(df, value: str = "value") -> DataFrame:
    """Add ``_text`` (strict UTF-8 text or null), ``_valid`` and ``_rec``:
    the VARIANT of a message that is exactly one JSON object, else null."""
    staged = with_json(df.withColumn("_text", strict_text(value)))
    return staged.withColumn("_rec", F.when(F.col("_valid") & is_object_text(F.col("_text")),
                                            F.col("_json"))).drop("_json")


SCALAR_KINDS = {
    "string": lambda k: k == "STRING",
    "bigint": lambda k: k.isin(*INTEGRAL_KINDS),
    "double": lambda k: k.isin(*INTEGRAL_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
}


def extract(df, rec: str, fields: dict) -> DataFrame:
    """Add typed columns taken from the record variant ``rec``.

    ``fields`` maps an output name to ``(path, type)``, type one of string,
    bigint, double, text (a string's content or a number's text), timestamp
    (event time: epoch milliseconds or ISO-8601 with zone) or object (true
    when the value is a JSON object).  Work is staged so every path is looked
    up once and every kind computed once: values, then kinds, then results."""
    names = list(fields)
    staged = df.select("*", *[F.variant_get(F.col(rec), path, "variant").alias(f"_v_{n}")
                              for n, (path, _) in fields.items()])
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_k_{n}")
                                  for n, (_, kind) in fields.items() if kind != "object"]
                           + [F.try_variant_get(F.col(f"_v_{n}"), "$", "map<string,variant>").isNotNull()
                              .alias(f"_k_{n}") for n, (_, kind) in fields.items() if kind == "object"])
    out = []
    for n, (_, kind) in fields.items():
        v, k = F.col(f"_v_{n}"), F.col(f"_k_{n}")
        number = k.isin(*INTEGRAL_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
        if kind in SCALAR_KINDS:
            col = F.when(SCALAR_KINDS[kind](k), F.try_variant_get(v, "$", kind))
        elif kind == "text":
            col = (F.when(k == "STRING", F.variant_get(v, "$", "string"))
                   .when(number, F.to_json(v)))
        elif kind == "timestamp":
            s = F.variant_get(v, "$", "string")
            millis = F.variant_get(v, "$", "bigint")
            col = (F.when(k.isin(*INTEGRAL_KINDS), F.when(millis.between(*TIMESTAMP_MILLIS), F.timestamp_millis(millis)))
                   .when((k == "STRING") & F.regexp_like(s, F.lit(ISO_INSTANT)), F.try_to_timestamp(s)))
        elif kind == "object":
            col = k
        else:
            raise ValueError(f"unknown field type {kind!r}")
        out.append(col.alias(n))
    return staged.select(*[c for c in df.columns], *out)


#: Milliseconds of the years 1 to 9999; other numbers are no event time.
TIMESTAMP_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def is_object_text(text) -> Column:
    """For a text already known to be valid JSON: true when it is an object."""
    return F.regexp_like(_col(text), F.lit(f"^{JSON_WS_CLASS}*\\{{"))


def kind_of(v) -> Column:
    """Spark's type name for a variant value: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...> or VOID (JSON null).  Null when
    the value is missing."""
    return F.schema_of_variant(_col(v))


def json_kind(v) -> Column:
    """JSON kind of a variant value: null, string, integer, decimal, boolean,
    object or array.  Integers are numbers written without fraction or
    exponent; big ones arrive as DECIMAL(p,0)."""
    k = kind_of(v)
    return (F.when(k.isNull(), F.lit(None))
            .when(k == "VOID", "null")
            .when(k == "STRING", "string")
            .when(k.isin(*INTEGRAL_KINDS) | F.regexp_like(k, F.lit("^DECIMAL\\(\\d+,0\\)$")), "integer")
            .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), "decimal")
            .when(k == "BOOLEAN", "boolean")
            .when(k.startswith("OBJECT"), "object")
            .when(k.startswith("ARRAY"), "array")
            .otherwise("string"))


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def kinds_in_doubt(text) -> Column:
    """True when a record text may hold a number whose VARIANT hides how it is written:
    one with a fraction of zeros (``1.0`` is stored as 1) or an integer of more than 38
    digits (stored as a double)."""
    return F.regexp_like(_col(text), F.lit(r"\.0++\s*+[,}\]]|[0-9]{39}"))


def top_level_fields(v) -> Column:
    """Map of top-level key -> variant value of a record (last repeated key wins)."""
    return _col(v).try_cast("map<string,variant>")
