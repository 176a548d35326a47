"""Writing tables.

Parquet has no MERGE, so updates rewrite only the partitions they touch, with Spark's dynamic
partition overwrite: a replayed batch replaces its own output instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` as Parquet, optionally partitioned."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text_lines(df: DataFrame, column: str, order_by: str, path: str) -> None:
    """Write one line per row in ``order_by`` order: a range-partitioned sort, so part files are in order."""
    df.orderBy(order_by).select(column).write.mode("overwrite").text(path)


def merge_by_key(current: DataFrame, updates: DataFrame, key: Sequence[str], winner: Sequence[str]) -> DataFrame:
    """Upsert: per key keep the row that is largest in ``winner`` order among current and updates.

    The result does not depend on how updates are sliced or repeated, as long as the winner order is
    total on distinct rows.
    """
    both = current.unionByName(updates)
    rest = [c for c in both.columns if c not in key and c not in winner]
    # Largest struct in (winner..., rest...) order: a hash aggregation that combines per task before
    # the shuffle, so a key with many updates never sorts all of them in one task.
    best = F.max(F.struct(*[F.col(c) for c in (*winner, *rest)])).alias("_best")
    picked = both.groupBy(*key).agg(best)
    return picked.select(*key, *[F.col(f"_best.{c}").alias(c) for c in (*winner, *rest)]).select(*both.columns)
