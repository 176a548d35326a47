"""Mining hard negatives: for an anchor and a positive, rows of other labels that score nearly as high as the positive.

Scores are exact integer inner products, found by table lookup. An anchor's components are taken in groups of eight;
a table holds the sum of every subset of a group. A candidate's components, as binary numbers, give one byte per group
and bit position, which picks the subset of that position: the looked-up sums, shifted by the position and added over
all groups and positions, are the score.

Anchors and candidates are dealt into blocks, and every pair of blocks is one task's work. A task keeps only the best
few candidates of each anchor, so what it sends on doesn't depend on the block's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import cut_lineage

# Most anchors and most candidates of one task, and how many of them are scored at a time.
ANCHORS, CANDIDATES = 2048, 1 << 20
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 4096
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor_id long, bound long, id long, score long"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the embedding as integers floor(scale * x); rows with missing or non-finite parts are left out.

    Of rows that repeat a vec_id, the least (by label, then vector) counts.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.isnan(F.col("label").cast("double")) & finite)
    numbers = F.transform(parts, lambda x: F.floor(x * scale).cast("int")).alias("vector")
    best = F.min(F.struct(F.col("label").cast("double").alias("label"), numbers)).alias("best")
    return kept.groupBy("vec_id").agg(best).select("vec_id", "best.label", "best.vector")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    ends = np.cumsum(lengths)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), width), np.int64)
    out[rows, np.arange(len(rows)) - (ends - lengths)[rows]] = pc.list_flatten(vectors).to_numpy()
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of eight components the sums of all its 256 subsets: group, subset, anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Per bit position (two's complement, sign last) one byte per group of eight components: position, vector, group."""
    bits = 1 + max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length()
    return np.stack([np.packbits((vectors >> k) & 1 == 1, axis=1, bitorder="little") for k in range(bits)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all vectors behind ``planes`` with all anchors behind ``sums``."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for k, plane in enumerate(planes):
        part = sum(np.take(table, plane[:, g], axis=0) for g, table in enumerate(sums))
        total += -(part << k) if k == len(planes) - 1 else part << k
    return total


def _largest(keys: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest keys of each row, in any order."""
    return keys if keys.shape[1] <= most else np.partition(keys, -most, axis=1)[:, -most:]


def _search(anchors: pa.Table, rows: pa.Table, same_label: bool, most: int, percent: int) -> pa.Table:
    """For each anchor and each of its bounds, the best rows that score at most the bound and at least ``percent`` of it.

    Without bounds (null) all scores count. Rows are in id order, so a key made of score and place ranks ties by smaller id.
    """
    rows = rows.sort_by("vec_id")
    width = -(-max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, rows))) // 8) * 8
    vectors, targets = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
    n = len(vectors)
    if width * (int(np.abs(vectors).max()) + 1) * (int(np.abs(targets).max()) + 1) * n >= 1 << 62:
        raise ValueError("vector components are too large for exact 64-bit scores")
    planes, ids, labels = bit_planes(vectors), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    del vectors
    found = {"anchor_id": [], "bound": [], "id": [], "score": []}
    for first in range(0, len(targets), _ANCHORS_AT_ONCE):
        part = anchors.slice(first, _ANCHORS_AT_ONCE)
        sums, own, label = subset_sums(targets[first : first + _ANCHORS_AT_ONCE]), part["vec_id"].to_numpy(), part["label"].to_numpy()
        bounds = part["bounds"].to_pylist()
        slots = max(len(b) for b in bounds)
        limit = np.array([[_NONE if x is None else x for x in b] + [_NONE] * (slots - len(b)) for b in bounds], np.int64)
        given = np.array([[True] * len(b) + [False] * (slots - len(b)) for b in bounds])
        free = limit == _NONE
        best = [np.zeros((len(part), 0), np.int64)] * slots
        for at in range(0, n, _CANDIDATES_AT_ONCE):
            here = slice(at, at + _CANDIDATES_AT_ONCE)
            score = scores(sums, planes[:, here]).T
            fits = (labels[here] == label[:, None]) == same_label
            fits &= ids[here] != own[:, None]
            keys = score * n + np.arange(n - 1, -1, -1)[here]
            for s in range(slots):
                top = limit[:, s, None]
                inside = fits & given[:, s, None] & (free[:, s, None] | ((score <= top) & (100 * score >= percent * top)))
                best[s] = _largest(np.concatenate([best[s], np.where(inside, keys, _NONE)], axis=1), most)
        for s in range(slots):
            row, column = np.nonzero(best[s] != _NONE)
            key = best[s][row, column]
            found["anchor_id"].append(own[row])
            found["bound"].append(limit[row, s])
            found["id"].append(ids[n - 1 - key % n])
            found["score"].append(key // n)
    return pa.table({k: np.concatenate([np.zeros(0, np.int64), *v]) for k, v in found.items()})


def _best_rows(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, same_label: bool, most: int, percent: int = 0) -> DataFrame:
    """The best ``most`` rows per anchor and bound, with ``rank`` from 1; ``anchors`` has vec_id, label, vector, bounds."""
    tasks = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks = max(1, -(-n_anchors // ANCHORS))
    row_blocks = max(1, -(-n_rows // CANDIDATES), min(-(-tasks // anchor_blocks), -(-n_rows // _CANDIDATES_AT_ONCE)))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    a = anchors.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector", "bounds")])
    a = a.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    r = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("anchor_id", "bound", "id", "score")})
        return _search(left, right, same_label, most, percent)

    pair = ["anchor_block", "row_block"]
    found = a.groupBy(*pair).cogroup(r.groupBy(*pair)).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score just below the positive.

    ``rows`` has vec_id, label (a number) and embedding (numbers); other columns are ignored, and so are rows in which
    any of the three is null or not finite. A row's score is its inner product with the anchor, both as integers
    floor(``scale`` * x); shorter vectors end in zeros. Higher scores come first, ties by smaller vec_id. An anchor's
    positives are its first ``positives`` other rows of the same label. The negatives of a positive are the first
    ``negatives`` rows of other labels that score at most as high and at least ``least_percent`` per cent as high.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    vectors = cut_lineage(whole_vectors(rows.select("vec_id", "label", "embedding"), scale))
    anchors = vectors.where(is_anchor)
    sizes = anchors.count(), vectors.count()
    nothing = F.array(F.lit(None).cast("long"))
    found = _best_rows(anchors.withColumn("bounds", nothing), vectors, *sizes, True, positives)
    chosen = cut_lineage(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    bounds = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bounds"))
    below = _best_rows(anchors.join(bounds, "vec_id"), vectors, *sizes, False, negatives, least_percent)
    below = below.select("anchor_id", F.col("bound").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    joined = chosen.join(below, ["anchor_id", "positive_score"])
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
