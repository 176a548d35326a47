"""Exact de-duplication by a Golomb-coded fingerprint exchange.

Each block of documents sends the sorted, compressed fingerprints of its texts to their owners and gets
a bitmap of those that another block holds too. Only texts marked there, or repeated inside their
block, are suspects: they alone are grouped again, by the digest of all their bytes.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.exchange import Answers, ask_all, lookup, repeated
from streamtally.session import cut_lineage

_COLUMNS = "doc_id long, text_sha256 string, normalised binary"


class _Texts:
    """A block's texts with A-Z lower-cased (bytes.lower changes nothing else), and their digests."""

    def __init__(self, docs: pa.Table):
        self.ids = docs["doc_id"]
        self.texts = [(x or b"").lower() for x in docs["text"].cast(pa.binary()).to_pylist()]
        self.digests = [sha256(x).digest() for x in self.texts]
        self.prints = np.frombuffer(b"".join(x[:8] for x in self.digests), "<u8")


def _fingerprints(block: _Texts, _: Answers) -> np.ndarray:
    return block.prints


def _mark(block: _Texts, answers: Answers) -> pa.Table:
    suspect = lookup(block.prints, answers[0]) | repeated(block.prints)
    return pa.table(
        {
            "doc_id": block.ids,
            "text_sha256": pa.array([x.hex() for x in block.digests], pa.string()),
            "normalised": pa.array([x if s else None for x, s in zip(block.texts, suspect, strict=True)], pa.binary()),
        }
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    ``docs`` has doc_id and text; other columns are ignored. Texts are equal when identical after
    lower-casing A-Z. Null counts as an empty text; of equal texts the row with the largest doc_id stays
    (null only when the whole group has no id). Rows repeating a doc_id are rows of their own, and all of
    them are marked as kept when theirs is the id that stays. Returns doc_id, keep_id, group_size, kept,
    text_sha256.
    """
    marked = cut_lineage(ask_all(docs.select("doc_id", "text"), _Texts, [(_fingerprints, False)], _mark, _COLUMNS))
    groups = (
        marked.where("normalised is not null")
        .groupBy("text_sha256")
        .agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            (F.min("normalised") == F.max("normalised")).alias("same_bytes"),
        )
        .withColumn("keep_id", F.when(F.col("same_bytes"), F.col("keep_id")).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest"))))
    )
    ids = marked.select("doc_id", "text_sha256")
    return ids.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
