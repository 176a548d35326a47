"""Order-dependent computations within a key (a topic partition, a group's commits), split into chunks.

A window partitioned by topic and partition alone would put a whole partition -- possibly a third of
the log -- into one task. These helpers cut the ordered sequence into chunks of ``chunk`` consecutive
order values, run the window inside each chunk, and carry what crosses chunk borders through a small
per-chunk summary (one row per chunk, so its windows stay tiny). Results equal the unchunked window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _chunk_of(order: str, chunk: int):
    return F.floor(F.col(order) / F.lit(chunk)).cast("bigint")


def previous_in_order(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], chunk: int
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value on the preceding row within ``keys`` by ``order``.

    ``order`` must be unique within ``keys``. Adds ``has_prev`` (false on the first row of a key).
    """
    keys = list(keys)
    d = df.withColumn("_chunk", _chunk_of(order, chunk))
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    summary = d.groupBy(*keys, "_chunk").agg(*[F.max_by(c, order).alias(f"_last_{c}") for c in cols])
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(
        *keys,
        "_chunk",
        F.lag("_chunk").over(ws).isNotNull().alias("_carried"),
        *[F.lag(f"_last_{c}").over(ws).alias(f"_carry_{c}") for c in cols],
    )
    j = d.join(summary, [*keys, "_chunk"], "left")
    out = j.select(
        *df.columns,
        *[F.when(F.col("_first"), F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}") for c in cols],
        (~F.col("_first") | F.col("_carried")).alias("has_prev"),
    )
    return out


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, col: str, chunk: int) -> DataFrame:
    """Add ``high``: the largest ``col`` among rows of the same key with a smaller ``order``."""
    keys = list(keys)
    d = df.withColumn("_chunk", _chunk_of(order, chunk))
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_high", F.max(col).over(w))
    summary = d.groupBy(*keys, "_chunk").agg(F.max(col).alias("_chunk_max"))
    ws = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.max("_chunk_max").over(ws).alias("_carry"))
    j = d.join(summary, [*keys, "_chunk"], "left")
    return j.select(*df.columns, F.greatest("_in_high", "_carry").alias("high"))


def count_below(records: DataFrame, points: DataFrame, chunk: int, key: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """For each point (key..., ``pos`` and any tag columns), the number of records with offset < pos.

    ``records`` holds one row per record with the key columns and ``offset``. Points and records are
    merged and ordered inside each (key, chunk); a running count gives records below the point in its
    chunk, and a prefix sum over chunk counts adds the records of earlier chunks. No point is ever
    paired with all records of a partition.
    """
    key = list(key)
    tags = [c for c in points.columns if c not in key and c != "pos"]
    tag = F.struct(*[F.col(c) for c in tags])
    pts = points.select(*key, "pos", F.lit(0).alias("_is_rec"), tag.alias("_tag"))
    recs = records.select(
        *key,
        F.col("offset").alias("pos"),
        F.lit(1).alias("_is_rec"),
        F.lit(None).cast(pts.schema["_tag"].dataType).alias("_tag"),
    )
    u = recs.unionByName(pts).withColumn("_chunk", _chunk_of("pos", chunk))
    w = (
        Window.partitionBy(*key, "_chunk")
        .orderBy("pos", "_is_rec")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = u.withColumn("_within", F.sum("_is_rec").over(w))
    chunk_counts = u.groupBy(*key, "_chunk").agg(F.sum("_is_rec").alias("_n"))
    ws = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_counts.select(*key, "_chunk", F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_before"))
    at_points = u.where(F.col("_is_rec") == 0).join(prefix, [*key, "_chunk"], "left")
    return at_points.select(
        *key, "pos", *[F.col("_tag")[c].alias(c) for c in tags], (F.col("_before") + F.col("_within")).cast("bigint").alias("below")
    )


def number_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_cols: Sequence[str]
) -> DataFrame:
    """Add ``seq``: the 0-based position of each row within ``keys`` in ``order``.

    ``chunk_cols`` (already columns of ``df``) cut each key into bounded chunks whose tuple order agrees
    with ``order``; row numbers run inside a chunk and a prefix sum over chunk sizes shifts them.
    """
    keys, order, chunk_cols = list(keys), list(order), list(chunk_cols)
    w = Window.partitionBy(*keys, *chunk_cols).orderBy(*order)
    d = df.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = d.groupBy(*keys, *chunk_cols).agg(F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
    prefix = sizes.select(*keys, *chunk_cols, F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_base"))
    j = d.join(prefix, [*keys, *chunk_cols], "left")
    return j.select(*df.columns, (F.col("_base") + F.col("_rn")).cast("bigint").alias("seq"))


def running_sum_through(df: DataFrame, keys: Sequence[str], order: str, col: str, chunk: int) -> DataFrame:
    """Add ``depth``: the sum of ``col`` over rows of the same key with ``order`` up to and including this row."""
    keys = list(keys)
    d = df.withColumn("_chunk", _chunk_of(order, chunk))
    w = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in_sum", F.sum(col).over(w))
    summary = d.groupBy(*keys, "_chunk").agg(F.sum(col).alias("_chunk_sum"))
    ws = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.coalesce(F.sum("_chunk_sum").over(ws), F.lit(0)).alias("_carry"))
    j = d.join(summary, [*keys, "_chunk"], "left")
    return j.select(*df.columns, (F.col("_carry") + F.col("_in_sum")).alias("depth"))


def first_at_or_after(
    records: DataFrame, points: DataFrame, value: str, chunk: int, key: Sequence[str] = ("topic", "partition")
) -> DataFrame:
    """As-of lookup: for each point (key..., ``pos``, tags), ``value`` of the first record with offset >= pos.

    ``records`` holds the key columns, ``offset`` and ``value``. Inside each (key, chunk) rows are
    ordered by position descending, records before points at equal positions, so the record a point
    needs is the last record seen by a running frame (linear, unlike a frame reaching forward). A point
    whose chunk has no record at or after it takes the first record of the next non-empty chunk from a
    per-chunk summary. Null when no record lies at or after the point.
    """
    key = list(key)
    tags = [c for c in points.columns if c not in key and c != "pos"]
    tag = F.struct(*[F.col(c) for c in tags])
    boxed = T.StructType([T.StructField("v", records.schema[value].dataType)])
    pts = points.select(*key, "pos", F.lit(0).alias("_is_rec"), tag.alias("_tag"), F.lit(None).cast(boxed).alias("_box"))
    recs = records.select(
        *key,
        F.col("offset").alias("pos"),
        F.lit(1).alias("_is_rec"),
        F.lit(None).cast(pts.schema["_tag"].dataType).alias("_tag"),
        F.struct(F.col(value).alias("v")).alias("_box"),
    )
    u = recs.unionByName(pts).withColumn("_chunk", _chunk_of("pos", chunk))
    w = (
        Window.partitionBy(*key, "_chunk")
        .orderBy(F.col("pos").desc(), F.col("_is_rec").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The box is null on point rows only, so ignorenulls skips points but keeps null record values.
    u = u.withColumn("_next", F.last("_box", ignorenulls=True).over(w))
    firsts = u.where(F.col("_is_rec") == 1).groupBy(*key, "_chunk").agg(F.min_by("_box", "pos").alias("_own"))
    at = u.where(F.col("_is_rec") == 0)
    empty = at.select(*key, "_chunk").distinct().join(firsts.select(*key, "_chunk"), [*key, "_chunk"], "left_anti")
    chunks = firsts.unionByName(empty.withColumn("_own", F.lit(None).cast(boxed)))
    wn = Window.partitionBy(*key).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nxt = chunks.select(*key, "_chunk", F.last("_own", ignorenulls=True).over(wn).alias("_later"))
    j = at.join(nxt, [*key, "_chunk"], "left")
    found = F.coalesce(F.col("_next"), F.col("_later"))
    return j.select(*key, "pos", *[F.col("_tag")[c].alias(c) for c in tags], found["v"].alias(value))
