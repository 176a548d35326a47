"""Decoding and splitting of message bodies.

All expressions are built-in Spark functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as a UTF-8 decoder with replacement does.

    Each malformed sequence becomes U+FFFD; valid text (CJK, emoji, decomposed accents) is unchanged
    and null stays null. Decoding never fails.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_malformed_utf8(c: Column | str) -> Column:
    """True when the bytes are not valid UTF-8; false for valid bytes and for null."""
    return F.coalesce(~F.is_valid_utf8(_col(c).cast("string")), F.lit(False))


def space_split(c: Column | str) -> Column:
    """Split text on U+0020 only, with the semantics of Java's ``String.split(" ")``.

    Leading and interior empty tokens are kept (counted as the word ""), trailing ones are dropped;
    the empty string gives one empty token; a string of only spaces gives none; null gives null (no
    tokens after ``explode``). Tabs, newlines and other spaces stay inside tokens. ``rtrim`` without
    arguments trims U+0020 only, and ``split`` with limit -1 keeps empty tokens.
    """
    t = _col(c)
    trimmed = F.rtrim(t)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def byte_length(c: Column | str) -> Column:
    """Length in bytes of a binary or string column; null stays null."""
    return F.octet_length(_col(c))


def char_length(c: Column | str) -> Column:
    """Length of text in Unicode code points (a replacement character counts as one)."""
    return F.char_length(_col(c))
