"""Partition routing rules for outgoing messages.

A rule is any Column expression over the message; the publisher stores it in the ``partition`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_partition(partition: int = 0) -> Column:
    """Every message to one partition (the default rule sends everything to partition 0)."""
    return F.lit(partition).cast("int")


def key_hash_partition(key: Column | str, partitions: int, null_partition: Column | int = 0) -> Column:
    """CRC-32 (IEEE, unsigned) of the key's UTF-8 bytes modulo ``partitions``.

    ``key`` may be text (encoded as UTF-8) or bytes. A null key goes to ``null_partition``.
    """
    k = F.col(key) if isinstance(key, str) else key
    fallback = null_partition if isinstance(null_partition, Column) else F.lit(null_partition)
    return F.when(k.isNull(), fallback).otherwise(F.pmod(F.crc32(k.cast("binary")), F.lit(partitions))).cast("int")
