"""Finding benchmark items inside documents by a prefix filter on shingle hashes.

An item is short and a document may be long, so their Jaccard similarity says little. Instead each item
is looked up by its smallest shingle hashes. How many depends on the item's size: one more than the
shingles it may lack, so an item that is contained well enough is always found. Pairs found this way are
then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BROADCAST_ROWS = 1_000_000
_SEPARATORS = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS), lambda w: w != "")


def _runs(words: Column, width: Column | int, name) -> Column:
    """name(words of the run) for every run of ``width`` words; none if there are fewer words."""
    count = F.size(words) - width + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: name(F.slice(words, i, width)))).otherwise(F.array())


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, item_id, containment.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored. An item counts
    as contained when at least ``containment`` of its distinct shingles of ``width`` lower-cased words occur
    in the document; an item with fewer words is one shingle. Items without words are never found, null
    texts are empty, and rows that repeat an id are compared one by one, the best pair counting.
    """
    sized = items.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    sized = sized.withColumn("width", F.least(F.size("words"), F.lit(width)))
    shingled = sized.select(
        "item_id",
        "width",
        F.xxhash64("words").alias("item"),
        F.array_distinct(_runs(F.col("words"), F.col("width"), lambda run: F.array_join(run, " "))).alias("shingles"),
    ).distinct()
    hashed = shingled.select("item_id", "item", "width", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    smallest = Window.partitionBy("item_id", "item").orderBy(F.xxhash64("shingle"), "shingle")
    may_lack = F.floor(F.col("n") * F.lit(1 - containment) + F.lit(1e-9))
    sketch = (
        hashed.withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= may_lack + 1)
        .select("item_id", "item", "width", F.xxhash64("shingle").alias("mark"))
    )
    widths = sorted(r["width"] for r in sketch.select("width").distinct().collect())
    small = sketch.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS

    texts = docs.select("doc_id", _words("text").alias("words"))
    probes = [
        texts.select("doc_id", F.lit(w).alias("width"), F.explode(_runs(F.col("words"), w, lambda run: F.xxhash64(F.array_join(run, " ")))).alias("mark"))
        for w in widths or [width]
    ]
    probe = probes[0]
    for more in probes[1:]:
        probe = probe.unionByName(more)
    pairs = probe.join(F.broadcast(sketch) if small else sketch, ["width", "mark"]).select("doc_id", "item_id", "item").distinct()

    found = (
        pairs.withColumnsRenamed({"doc_id": "_doc", "item_id": "_id", "item": "_item"})
        .join(shingled, (F.col("_item") == F.col("item")) & F.col("_id").eqNullSafe(F.col("item_id")))
        .select("_doc", "item_id", "width", "shingles")
    )
    compared = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_doc")))
    own = _runs(F.col("words"), F.col("width"), lambda run: F.array_join(run, " "))
    share = F.size(F.array_intersect("shingles", own)) / F.size("shingles")
    return (
        compared.withColumn("words", _words("text"))
        .select("doc_id", "item_id", share.alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= containment)
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = find_benchmark_items(docs, items, **options).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]), "left_anti")
