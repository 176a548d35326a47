"""Record headers: ``array<struct<key string, value binary>>`` as in Spark's Kafka source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8

# Header a publisher attaches to every message: the decimal text of the outgoing message id.
MSG_ID_HEADER = "msg_id"


def header_text(name: str, headers: Column | str = "headers") -> Column:
    """Value of the first header called ``name``, decoded as UTF-8; null when absent."""
    h = F.col(headers) if isinstance(headers, str) else headers
    first = F.get(F.filter(h, lambda x: x["key"] == F.lit(name)), 0)
    return decode_utf8(first["value"])


def parse_decimal_long(text: Column) -> Column:
    """A plain decimal integer (optional sign, digits only, no spaces) as bigint; null otherwise."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def msg_id_from_headers(headers: Column | str = "headers") -> Column:
    """Message id carried in the first ``msg_id`` header; null when absent or not plain decimal text."""
    return parse_decimal_long(header_text(MSG_ID_HEADER, headers))
