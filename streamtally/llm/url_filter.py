"""Judging web addresses by long lists of allowed and blocked hosts and paths, without joining the pages with the lists.

A cascade of Bloom filters answers whether a key is listed, exactly, for every key that the pages can ask about: the
first filter holds the listed keys, the second those keys of the pages that the first wrongly lets through, the third
the listed keys that the second lets through, and so on until nothing wrong is left. It takes about two bits per listed
key for every doubling of the number of pages, so it travels with the tasks as a constant.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.session import cut_lineage

# Listed keys per cascade: at 40 bits a key about 10 MB. Longer lists are applied in several passes.
KEYS_AT_ONCE = 1 << 21
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash sign; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BloomFilter:
    """A Bloom filter over string keys as a constant expression. ``salt`` makes its hashes independent of other filters'."""

    def __init__(self, keys: DataFrame, count: int, hashes: int, salt: int):
        self.hashes, self.salt = hashes, salt
        self.bits = 64 * ceil(max(1, count) * hashes / log(2) / 64)
        places = keys.select(F.explode(self._places(F.col("key"))).alias("place"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        words = [0] * (self.bits // 64)
        for row in places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
            words[row["word"]] = row["bits"]
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")

    def _places(self, key: Column) -> Column:
        h = F.xxhash64(key, F.lit(self.salt))
        low, high = h.bitwiseAND((1 << 32) - 1), F.shiftrightunsigned(h, 32)
        return F.transform(F.sequence(F.lit(0), F.lit(self.hashes - 1)), lambda i: (low + i * high) % self.bits)

    def lets_through(self, key: Column) -> Column:
        word = lambda place: F.element_at(self.words, (F.floor(place / 64) + 1).cast("int"))
        return F.forall(self._places(key), lambda place: F.getbit(word(place), (place % 64).cast("int")) == 1)


class FilterCascade:
    """Exact membership in ``listed`` for all keys in ``asked`` (both: column key); ``most_asked`` bounds their number."""

    def __init__(self, listed: DataFrame, asked: DataFrame, most_asked: int):
        listed = cut_lineage(listed.select("key").distinct())
        count = listed.count()
        # This share of false keys makes the whole cascade smallest.
        share = min(0.5, max(1, count) / max(1, most_asked) * 0.5**0.5)
        self.filters = [BloomFilter(listed, count, ceil(-log2(share)), 0)]
        inside = listed
        outside = cut_lineage(asked.where(self.filters[0].lets_through(F.col("key"))).select("key").distinct().join(listed, "key", "left_anti"))
        while count := outside.count():
            self.filters.append(BloomFilter(outside, count, 1, len(self.filters)))
            inside, outside = outside, cut_lineage(inside.where(self.filters[-1].lets_through(F.col("key"))))

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: filters let it through up to one that holds listed keys."""
        found = self.filters[-1].lets_through(key)
        for earlier in reversed(self.filters[:-1]):
            found = earlier.lets_through(key) & ~found
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each page's address, or ``otherwise``.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict (``allow`` or ``block``); other columns are
    ignored, and so are rules with a null. A rule fits its host and all hosts below it, if the address's path starts with
    the rule's. Of rules of equal length the one with the longer host wins, and ``block`` wins over ``allow``. Returns
    page_id, host, path, rule (host and path of the rule, or null) and verdict. An address that is null or has no ``://``
    has an empty host and path, which no rule fits; repeated pages are judged one by one.
    """
    known = rules.select("host", "path", (F.col("verdict") == "block").alias("blocks")).dropna().where("host != ''")
    known = known.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "blocks").distinct()
    key = lambda blocks, host, path: F.concat(F.when(blocks, "block ").otherwise("allow "), host, path)
    listed = cut_lineage(known.select(key(F.col("blocks"), F.col("host"), F.col("path")).alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")))
    # Only so many labels and path characters as some rule has can match: a handful of pairs, whatever the list's length.
    shapes = listed.select("labels", "chars").distinct().collect()
    shape = F.array(*[F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["chars"]).alias("chars"), F.lit(b).alias("blocks")) for r in shapes for b in (False, True)])

    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.lit(None).cast("struct<length:int,host:int,blocks:boolean,rule:string>").alias("best"))
    if not shapes:
        return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.lit(otherwise).alias("verdict"))
    fits = F.filter(shape, lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["chars"] <= F.length("path")) & (F.col("host") != ""))

    def candidate(s: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"])
        rule = F.concat(host, F.substring(F.col("path"), F.lit(1), s["chars"]))
        return F.struct(F.length(rule).alias("length"), F.length(host).alias("host"), s["blocks"].alias("blocks"), rule.alias("rule"))

    tagged = lambda c: key(c["blocks"], c["rule"], F.lit(""))
    asked = judged.select(F.explode(F.transform(fits, lambda s: tagged(candidate(s)))).alias("key"))
    passes = ceil(listed.count() / KEYS_AT_ONCE)
    most_asked = pages.count() * len(shapes) * 2
    for part in range(passes):
        cascade = FilterCascade(listed.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == part), asked, most_asked)
        found = F.filter(F.transform(fits, candidate), lambda c: cascade.holds(tagged(c)))
        judged = judged.withColumn("best", F.array_max(F.concat(found, F.array("best"))))
        if passes > 1:
            judged = cut_lineage(judged)
    verdict = F.when(F.col("best.blocks"), "block").when(~F.col("best.blocks"), "allow").otherwise(otherwise)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
