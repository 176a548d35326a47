"""Mixing sources to target weights by fixed-length blocks.

Every source's words are laid end to end and cut into blocks. Each source gets as many output slots as
its target needs; a slot lands in a random output shard, so the sources' counts per shard are multinomial
while their totals are exact. Slots map to blocks through a permutation of the source's block numbers,
and a join by that number brings in the documents behind each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_STRETCH = 1 << 16


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: number, source, source_size, target.

    A source's target is at most ``most`` times its size; what it can't take goes to the others by
    weight. Sources fill up in order of limit per weight, so running sums tell which ones are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weights_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("ratio") * F.col("weights_left") <= F.col("left"))
    )
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    open_words = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    target = F.when(F.col("full"), F.col("limit")).otherwise(open_words * F.col("weight") / open_weight)
    return sources.select("number", "source", "source_size", target.alias("target"))


def _coprime(n: Column) -> Column:
    """A multiplier without a common factor with n, near the golden section of n (of 2^24 for larger n)."""
    start = F.floor(F.least(n, F.lit(1 << 24)) * 0.618).cast("long") + 1
    pair = F.struct

    def divisor(a: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(92))
        first = pair(a.cast("long").alias("a"), n.cast("long").alias("b"))
        step = lambda s, _: F.when(s["b"] == 0, s).otherwise(pair(s["b"].alias("a"), F.try_mod(s["a"], s["b"]).alias("b")))
        return F.aggregate(steps, first, step)["a"]

    return F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(127)), lambda i: start + i), lambda a: divisor(a) == 1), 1)


def _packed(docs: DataFrame, chunks: int) -> DataFrame:
    """Add ``start``: the words before each document in its source, in a repeatable mixed-up order.

    Documents are summed in chunks first, so no task orders a whole source.
    """
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    inside = Window.partitionBy("number", "chunk").orderBy("doc_id", "size", "mark").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = docs.groupBy("number", "chunk").agg(F.sum("size").alias("words"))
    sums = sums.select("number", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    return (
        docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(sums, ["number", "chunk"])
        .withColumn("start", F.col("base") + F.col("inside"))
        .drop("chunk", "base", "inside")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 256,
    shard_blocks: int = 1 << 16,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents in which each source has a share by weight.

    ``docs`` has doc_id, text and source; other columns are ignored. Sources, in code-point order with
    null last, take the weights in turn. The mix has ``share`` times all words; a source gives at most
    ``most`` times its own. Returns two frames. The documents: doc_id, source, size, source_size, target,
    taken (words drawn, repeats counted). The draws: shard, place (order within the shard), doc_id,
    first_word, n_words. A text that is null or without words is never drawn; rows repeating a doc_id are
    drawn as documents of their own; an empty table gives empty results. Reruns agree.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = docs.select(
        "doc_id",
        "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("text").alias("mark"),
    )
    sources = _targets(sizes, weights, share, most)
    numbered = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    packed = _packed(numbered, 4 * partitions)

    length = F.lit(block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / length)
    parts = (
        packed.where("size > 0")
        .select("number", "start", "size", "doc_id", F.explode(F.sequence(F.floor(F.col("start") / length), last)).alias("block"))
        .withColumn("from", F.greatest(F.lit(0), F.col("start") - F.col("block") * length))
        .withColumn("to", F.least(length, F.col("start") + F.col("size") - F.col("block") * length))
    )

    # Words to draw: whole passes over the source, then the first blocks of one more, the last of them cut.
    words = F.least(F.round("target"), F.floor(F.col("source_size") * F.lit(float(most)))).cast("long")
    per_pass = F.ceil(F.col("source_size") / length)
    plans = (
        sources.where("source_size > 0")
        .withColumn("words", words)
        .withColumn("blocks", per_pass)
        .withColumn("whole", F.floor(F.col("source_size") / length))
        .withColumn("passes", F.floor(F.col("words") / F.col("source_size")))
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / length))
        .withColumn("factor", _coprime(F.greatest(F.col("whole"), F.lit(1))))
        .withColumn("shift", F.pmod(F.xxhash64("number", F.lit(seed)), F.greatest(F.col("whole"), F.lit(1))))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(1))) / shard_blocks)))
        .where("slots > 0")
    )
    stretches = plans.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _STRETCH))))
    slots = (
        stretches.repartition(partitions, "number", "stretch")
        .withColumn("slot", F.explode(F.sequence(F.col("stretch") * _STRETCH, F.least(F.col("slots"), (F.col("stretch") + 1) * _STRETCH) - 1)))
        .withColumn("turn", F.col("slot") % F.col("blocks"))
        .withColumn("block", F.when(F.col("turn") < F.col("whole"), F.try_mod(F.col("turn") * F.col("factor") + F.col("shift"), F.col("whole"))).otherwise(F.col("turn")))
        .withColumn("take", F.when(F.col("slot") < F.col("passes") * F.col("blocks"), length).otherwise(F.least(length, F.col("rest") - F.col("turn") * length)))
        .withColumn("place", F.xxhash64("number", "slot", F.lit(seed)))
        .select("number", "block", "take", F.pmod("place", "shards").alias("shard"), "place")
    )
    drawn = slots.join(parts, ["number", "block"]).where(F.col("from") < F.col("take"))
    drawn = drawn.withColumn("n_words", F.least("to", "take") - F.col("from"))

    taken = drawn.groupBy("number", "start").agg(F.sum("n_words").alias("taken"), F.lit(True).alias("any"))
    at = F.when(F.col("size") > 0, F.col("start"))
    documents = packed.withColumn("at", at).join(
        taken.withColumnsRenamed({"number": "n", "start": "s"}), (F.col("number") == F.col("n")) & (F.col("at") == F.col("s")), "left"
    )
    documents = documents.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    first_word = F.col("block") * length + F.col("from") - F.col("start")
    return documents, drawn.select("shard", "place", "doc_id", first_word.alias("first_word"), "n_words")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each repeated by the share of it that was drawn.

    A document drawn 1.4 times appears once or twice, twice with a chance of 0.4 that its id decides.
    """
    taken, _ = mix_sources(docs, **options)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = taken.where("taken > 0").groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("_drawn"))
    copies = copies.select(F.col("doc_id").alias("id"), F.floor(F.col("_drawn") + chance).cast("int").alias("copies"))
    # Whole rows travel as one column, so no name in ``docs`` can clash.
    repeated = docs.select(F.struct("*").alias("row")).join(copies.where("copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
