"""Joining documents whose sets of word n-grams are nearly the same, by PartEnum signatures.

Two sets that are similar enough differ in at most k elements. Elements are dealt into more than k / 2
parts of three sub-parts each: some part then holds at most one difference, so two of its three sub-parts
are the same in both sets. Hashes of all such choices are the signatures, made per band of set sizes.
Only sets that can have a link get any: an element that no other set holds is missing from every
intersection, so a set with too many of them is linked with nothing.

Sets that share a signature make a group around one of them, the pivot. Most sets in a group are only
half similar, and a set is in many groups, so at first groups of few sets get outlines, a few bits per element.
These rule out nearly all pairs without a link and split groups into smaller ones. Groups that share a set
hang together: if few sets do, each is sent once, to one task that compares them all. Otherwise, so it is with
single groups; in a group of many sets, sets are compared with the pivot only. A set that the
pivot isn't linked with can only be linked to sets that differ from the pivot in nearly the same elements,
so the rarest of those elements make the next, smaller buckets. This goes on until no bucket is left, and
loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.arrays import distinct, lower_ascii, name_spans, name_windows, scramble, text_bytes, word_spans
from streamtally.llm.components import smallest_reachable
from streamtally.llm.exchange import Answers, ask_all, by_id, lookup, repeated, shortened
from streamtally.session import cut_lineage

# Elements of all sets together that one task compares.
_TASK_SHINGLES = 1 << 23
_SETS = "doc_id long, n_shingles long, set_name long, signatures array<long>, shingles array<long>"


@cache
def _bands(percent: int) -> list[int]:
    """The largest set size of each band; linked sets lie in the same band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100 // percent))
    return tops


def _outline(shingles: np.ndarray) -> bytes:
    """Whether an odd number of elements falls on each bit; there are at least two bits per element.

    Two outlines differ in no more bits than their sets do in elements. Their length in bits is a power of two,
    at least 64, and the two halves of one, combined by exclusive or, are the outline of half the length.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch["shingles"]
        borders = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        shingles = sets.flatten().to_numpy().view(np.uint64)
        outlines = [_outline(shingles[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        yield pa.record_batch([batch["id"], pa.array(np.diff(borders), pa.int64()), pa.array(outlines, pa.binary())], names=["id", "length", "outline"])


class _Block:
    """The shingle sets of a block of documents in id order."""

    def __init__(self, docs: pa.Table, width: int, percent: int):
        self.docs, self.percent = by_id(docs), percent
        data, borders = text_bytes(self.docs["text"])
        data = lower_ascii(data)
        starts, ends, by_text = word_spans(data, borders)
        words = name_spans(data, starts, ends)
        self.sets = []
        for a, b in zip(by_text[:-1], by_text[1:], strict=True):
            own = words[a:b]
            self.sets.append(distinct(name_windows(own, min(width, len(own))) if len(own) else own))
        self.names = np.array([scramble(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in self.sets], np.uint64)
        self.different: np.ndarray | None = None
        self.signed: tuple[np.ndarray, np.ndarray] | None = None

    def elements(self, answers: Answers) -> np.ndarray:
        """Shortened names of the shingles of each different set, taken from its first document."""
        if self.different is None:
            first = np.zeros(len(self.names), bool)
            first[np.unique(self.names, return_index=True)[1]] = True
            self.different = np.flatnonzero(first & ~lookup(self.names, answers[0]))
        return shortened(np.concatenate([np.zeros(0, np.uint64), *(self.sets[i] for i in self.different)]))

    def _linkable(self, answers: Answers) -> set[int]:
        """Documents whose set shares enough elements with others to be linked with one of them."""
        names = self.elements(answers)
        held = np.concatenate([[0], np.cumsum(lookup(names, answers[1]) | repeated(names))])
        sizes = np.array([len(self.sets[i]) for i in self.different], np.int64)
        ends = np.cumsum(sizes)
        enough = (held[ends] - held[ends - sizes]) * 100 >= sizes * self.percent
        return set(self.different[enough & (sizes > 0)].tolist())

    def _sign(self, shingles: np.ndarray) -> np.ndarray:
        """The signatures of one set, for its own size band and the next."""
        tops, found = _bands(self.percent), []
        own = int(np.searchsorted(tops, len(shingles)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(shingles), dtype=np.uint64)])
        for band in (own, own + 1):
            differ = 2 * tops[band] * (100 - self.percent) // (100 + self.percent)
            parts = differ // 2 + 1
            cuts = np.array([(i << 64) // (3 * parts) for i in range(1, 3 * parts)], np.uint64)
            at = np.concatenate([[0], np.searchsorted(shingles, cuts), [len(shingles)]])
            sums = (total[at[1:]] - total[at[:-1]]).reshape(parts, 3)
            rest = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
            place = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
            found.append(scramble(rest + scramble(place)).ravel())
        return np.concatenate(found)

    def signatures(self, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of the first document of each set that can have links, and the borders between the documents'."""
        if not self.signed:
            linkable = self._linkable(answers)
            signed = [self._sign(s) if i in linkable else np.zeros(0, np.uint64) for i, s in enumerate(self.sets)]
            self.signed = np.concatenate([np.zeros(0, np.uint64), *signed]), np.cumsum([0, *map(len, signed)])
        return self.signed


def _finish(block: _Block, answers: Answers) -> pa.Table:
    signatures, borders = block.signatures(answers)
    shared = lookup(signatures, answers[2]) | repeated(signatures)
    signs = [signatures[a:b][shared[a:b]].view(np.int64) for a, b in zip(borders[:-1], borders[1:], strict=True)]
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_shingles": pa.array([len(s) for s in block.sets], pa.int64()),
            "set_name": pa.array(block.names.view(np.int64)),
            "signatures": pa.array([s if len(s) else None for s in signs], pa.list_(pa.int64())),
            "shingles": pa.array([x.view(np.int64) if len(s) else None for x, s in zip(block.sets, signs, strict=True)], pa.list_(pa.int64())),
        }
    )


def _smaller_buckets(compared: DataFrame, percent: int) -> DataFrame:
    """Buckets in which every two linked sets meet that were compared with the same pivot: one row per member.

    Linked sets differ from each other in at most k elements, so they differ from the pivot in nearly the same
    ones. Of the elements in which a set differs from the pivot, sorted from rare to common, the first k + 1
    hold a shared one, and the first k / 2 + 1 do for the set that is nearer to the pivot.
    """
    differing = compared.withColumn("shingle", F.explode("differ")).withColumn("all", F.size("differ")).drop("differ")
    shared = differing.groupBy("pivot", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("pivot", "id")
    alone = F.col("all") - F.count("*").over(own)
    most = F.floor(F.col("size") * (100 - percent) / percent)
    return (
        differing.join(shared, ["pivot", "shingle"])
        .withColumn("rank", alone + F.row_number().over(own.orderBy("n", "shingle")))
        .where(F.col("rank") <= most + 1)
        .select(
            "id",
            "weight",
            F.xxhash64("pivot", "shingle").alias("bucket"),
            (~F.col("linked")).alias("open"),
            (F.col("rank") <= F.floor(most / 2) + 1).alias("near"),
        )
    )


def _split(percent: int):
    """Splits a group into those of sets that may be linked by their outlines; sets that are left alone are dropped.

    A new group is named by its members, so that equal ones found around several pivots are one.
    """

    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("id", "ascending")])
        ids, sizes = group["id"].to_numpy(), group["length"].to_numpy().astype(np.int64)
        outlines = group["outline"].to_pylist()
        widths = np.array([len(x) for x in outlines])
        component = np.arange(len(ids))
        for width in np.unique(widths):
            first, last = np.searchsorted(widths, [width, width + 1])
            end = int(np.searchsorted(sizes * percent, sizes[last - 1] * 100, "right"))
            folded = np.array([np.bitwise_xor.reduce(np.frombuffer(x, "<u8").reshape(-1, width // 8), axis=0) for x in outlines[first:end]])
            for i in range(first, last):
                near = int(np.searchsorted(sizes * percent, sizes[i] * 100, "right"))
                later = np.flatnonzero(component[i + 1 : near] != component[i]) + i + 1
                differ = np.bitwise_count(folded[later - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64)
                maybe = later[differ * (100 + percent) <= (sizes[later] + sizes[i]) * (100 - percent)]
                if len(maybe):
                    component[np.isin(component, component[maybe])] = component[i]
        _, component, members = np.unique(component, return_inverse=True, return_counts=True)
        least = np.full(len(members), np.iinfo(np.int64).max)
        np.minimum.at(least, component, ids)
        names = np.zeros(len(members), np.uint64)
        np.add.at(names, component, scramble(ids.view(np.uint64)))
        kept = members[component] > 1
        return pa.table({"group": names.view(np.int64)[component][kept], "least": least[component][kept], "id": ids[kept]})

    return split


def _compare_all(percent: int):
    """Makes links that connect all linked sets of a small group."""

    def compare(group: pa.Table) -> pa.Table:
        ids, sets = group["id"].to_numpy(), group["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        borders = np.concatenate([[0], np.cumsum(sizes)])
        different, elements = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        component, links = np.arange(len(ids)), []
        held = np.zeros(len(different), bool)
        for i in range(len(ids) - 1):
            own = elements[borders[i] : borders[i + 1]]
            held[own] = True
            # Sets that are connected already, and those of too different a size, need no comparing.
            later = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
            alike = np.minimum(sizes[later], sizes[i]) * 100 >= np.maximum(sizes[later], sizes[i]) * percent
            for j in later[alike]:
                if component[j] != component[i]:
                    both = np.count_nonzero(held[elements[borders[j] : borders[j + 1]]])
                    if both * 100 >= (sizes[i] + sizes[j] - both) * percent:
                        links.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
            held[own] = False
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _links(sets: DataFrame, percent: int, few: int) -> DataFrame:
    """Links between different sets (id, signatures, shingles) that connect all linked ones: a, b."""
    own = sets.select("id", "shingles")
    lengths = sets.select("id", F.size("shingles").alias("length"))
    outlines = cut_lineage(own.mapInArrow(_outlines, "id long, length long, outline binary"))
    other = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    members = sets.select("id", F.size("signatures").alias("weight"), F.explode("signatures").alias("bucket"), F.lit(True).alias("open"), F.lit(True).alias("near"))
    links = None
    while True:
        best = F.max(F.struct("weight", (-F.col("id")).alias("id")))
        pivots = members.groupBy("bucket").agg((-best["id"]).alias("pivot"), F.count("*").alias("n"), F.max("open").alias("any_open"), F.max("near").alias("any_near"))
        pairs = members.join(pivots.where("n > 1 and any_open and any_near"), "bucket").where("id != pivot").select("id", "weight", "pivot").distinct()
        pairs = cut_lineage(pairs)
        groups = pairs.join(lengths, "id").groupBy("pivot").agg(((F.count("*") < few) & (F.sum("length") <= _TASK_SHINGLES)).alias("small"))
        groups = cut_lineage(groups)
        small, large = groups.where("small").select("pivot"), groups.where("not small").select("pivot")
        near = pairs.join(small, "pivot").select("pivot", "id").unionByName(small.select("pivot", F.col("pivot").alias("id")))
        near = near.join(outlines, "id").groupBy("pivot").applyInArrow(_split(percent), "group long, least long, id long")
        near = cut_lineage(near.distinct())
        pairs = pairs.join(large, "pivot")
        # The sets that hang together by any groups, if one task can compare them all.
        edges = near.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(pairs.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        together = cut_lineage(smallest_reachable(edges))
        together = together.select("id", F.col("component_id").alias("group"))
        together = together.unionByName(together.select(F.col("group").alias("id"), "group").distinct())
        sizes = together.join(lengths, "id").groupBy("group").agg(F.count("*").alias("n"), F.sum("length").alias("size"))
        fitting = sizes.where((F.col("n") <= few) & (F.col("size") <= _TASK_SHINGLES)).select("group")
        whole = cut_lineage(together.join(fitting, "group"))
        pairs = pairs.join(whole.select("id"), "id", "left_anti")
        grouped = near.join(whole.select("id"), "id", "left_anti").select("group", "id").unionByName(whole.select("group", "id"))
        found = cut_lineage(grouped.join(own, "id").groupBy("group").applyInArrow(_compare_all(percent), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        if pairs.isEmpty():
            return links
        compared = (
            pairs.join(other, "pivot")
            .join(own, "id")
            .withColumn("added", F.array_except("shingles", "pivot_shingles"))
            .withColumn("size", F.size("shingles"))
            .withColumn("both", F.col("size") - F.size("added"))
            .withColumn("linked", F.col("both") * 100 >= (F.size("added") + F.size("pivot_shingles")) * percent)
            .select("id", "pivot", "weight", "linked", "size", F.concat("added", F.array_except("pivot_shingles", "shingles")).alias("differ"))
        )
        compared = cut_lineage(compared)
        links = links.unionByName(compared.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        unsettled = compared.where("not linked").select("pivot").distinct()
        if unsettled.isEmpty():
            return links
        members = _smaller_buckets(compared.join(unsettled, "pivot", "left_semi"), percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, few: int = 4096) -> DataFrame:
    """The component of every document under links between nearly equal sets of ``width``-word shingles.

    ``docs`` has doc_id and text; other columns are ignored. A-Z are lower-cased; words are runs of
    characters other than space and U+0009 to U+000D. A text with fewer words is one shingle; one that is
    null or without words has none and is linked with nothing. Two documents link when the intersection of
    their sets is at least ``percent`` per cent of the union. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links). Groups of at most ``few`` sets are compared in one task; the result
    doesn't depend on it. A document with a null id is a component of its own, without id.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null")
    questions = [
        (lambda block, _: block.names, True),
        (lambda block, answers: block.elements(answers), False),
        (lambda block, answers: block.signatures(answers)[0], False),
    ]
    found = cut_lineage(ask_all(known, lambda docs: _Block(docs, width, percent), questions, _finish, _SETS))
    groups = found.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("first_id"))
    sets = found.where("shingles is not null").select(F.col("doc_id").alias("id"), "signatures", "shingles")
    components = smallest_reachable(_links(sets, percent, few)).withColumnRenamed("id", "first_id")
    placed = groups.join(components, "first_id", "left").select("set_name", F.coalesce("component_id", "first_id").alias("component_id"))
    named = found.select("doc_id", "n_shingles", "set_name").join(placed, "set_name", "left")
    known = named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    alone = docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return known.unionByName(alone)
