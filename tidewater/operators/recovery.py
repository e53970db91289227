"""Complete records inside messages that are no record as a whole."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidewater.functions.text import decode_utf8
from tidewater.operators.validate import with_validity


def _no_constant(name: str):
    raise ValueError(name)


def strict_decoder() -> json.JSONDecoder:
    """Numbers stay text: their size doesn't matter here, and huge ones would cost time or fail."""
    return json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def leading_objects(text: str, decoder: json.JSONDecoder) -> list[str]:
    """The complete JSON objects that ``text`` starts with, one after another, as written.

    White space may stand before each; anything else, or a broken object, ends the search.
    """
    found, at = [], text.startswith("﻿") * 1
    while True:
        while text[at: at + 1] in (" ", "\t", "\n", "\r"):
            at += 1
        if text[at: at + 1] != "{":
            return found
        try:
            _, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            return found
        found.append(text[at:end])
        at = end


@F.pandas_udf(ArrayType(StringType()))
def leading_objects_udf(texts: pd.Series) -> pd.Series:
    decoder = strict_decoder()
    return texts.map(lambda t: None if t is None else leading_objects(t, decoder))


def with_recovered(messages: DataFrame) -> DataFrame:
    """Messages with a value that isn't exactly one JSON value, and ``items``: the records
    found in them.  Only these messages reach Python."""
    rejected = with_validity(messages.where(F.col("value").isNotNull())).where(~F.col("_valid")).drop("_text", "_valid")
    return rejected.withColumn("items", leading_objects_udf(decode_utf8("value")))
