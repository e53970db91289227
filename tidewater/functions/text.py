"""Column functions for message bytes and text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WS_CLASS = "[ \\t\\n\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(value) -> Column:
    """Bytes reinterpreted as a string without any check (may hold bad UTF-8)."""
    return _col(value).cast("string")


def decode_utf8(value) -> Column:
    """Decode bytes as UTF-8, each maximal ill-formed subsequence becoming U+FFFD.

    Valid UTF-8 passes through unchanged (byte-order marks, white space and
    newlines included); null stays null.
    """
    return F.make_valid_utf8(raw_text(value))


def is_strict_utf8(value) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlongs, surrogates or
    code points above U+10FFFF); null for a null value."""
    return F.is_valid_utf8(raw_text(value))


def strict_text(value) -> Column:
    """The text of well-formed UTF-8 bytes, null for anything else."""
    text = raw_text(value)
    return F.when(F.is_valid_utf8(text), text)


def byte_length(value) -> Column:
    """Length of a binary value in bytes."""
    return F.octet_length(_col(value))


def is_blank(text) -> Column:
    """Empty, or made only of JSON white space."""
    return F.regexp_like(_col(text), F.lit(f"^{JSON_WS_CLASS}*\\z"))


def drop_one_cr(text) -> Column:
    """Remove a single trailing carriage return, as a CRLF line ending leaves it."""
    return F.regexp_replace(_col(text), "\r\\z", "")
