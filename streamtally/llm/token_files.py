"""Token ids of all documents in bit-packed files.

An id takes as many bits as the vocabulary needs. Documents follow each other in id order, in packs of
whole documents; each pack knows its place, its number of ids and its documents' lengths, so a reader
unpacks any part with a few numpy operations and nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.arrays import distinct, name_spans, pieces, text_bytes
from streamtally.llm.exchange import by_id, in_blocks

_PACKS = "block int, pack int, first_id long, n_ids long, id_bits int, doc_ids array<long>, doc_lengths array<long>, ids binary"
_PACK_IDS = 1 << 18
_KNOWN_PIECES = 1 << 20
_PIECE = 1 << 20


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, most significant first."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack_ids(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, reading only their bytes."""
    if bits == 16:
        return np.frombuffer(packed, ">u2", count, 2 * first).astype(np.uint32)
    start = first * bits
    raw = np.frombuffer(packed, np.uint8)[start // 8 : (start + count * bits + 7) // 8]
    flat = np.unpackbits(raw)[start % 8 : start % 8 + count * bits].reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = flat
    return np.packbits(wide, axis=1).view(">u4")[:, 0].astype(np.uint32)


def _cuts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing its ids, beside the texts' own borders.

    A byte-level tokenizer never joins a letter or sign with white space after it, nor a letter with one of
    ``.,;:!?`` after it. Only ASCII and letters that start with byte C3 are told apart here.
    """
    last, before = data[:-1], np.concatenate([[0], data[:-2]]).astype(np.uint8)
    white = (data == 32) | ((data - np.uint8(9)) < 5)
    accented = (before == 0xC3) & (last >= 128) & (last != 0x97) & (last != 0xB7)
    letter = (((last | np.uint8(32)) - np.uint8(97)) < 26) | accented
    solid = accented | ((last > 32) & (last < 127))
    sign = np.isin(data[1:], np.frombuffer(b".,;:!?", np.uint8))
    inner = np.flatnonzero((white[1:] & solid) | (sign & letter)) + 1
    return distinct(np.concatenate([inner, borders]))


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # A Spark task has one core; more threads only keep more memory each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.names, self.at, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, found, lengths = data.tobytes(), [self.ids], []
        for i in range(0, len(names), 5000):
            texts = [raw[a:b].decode() for a, b in zip(starts[i : i + 5000].tolist(), ends[i : i + 5000].tolist(), strict=True)]
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths += map(len, coded)
            found.append(np.fromiter((x for ids in coded for x in ids), np.uint32))
        lengths = np.array(lengths, np.int64)
        at = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate(found)
        place = np.searchsorted(self.names, names)
        self.names, self.at, self.lengths = (np.insert(old, place, new) for old, new in ((self.names, names), (self.at, at), (self.lengths, lengths)))

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has; a part of the texts at a time, to save memory."""
        parts = [self._encode(data[borders[a] : borders[b]], borders[a : b + 1] - borders[a]) for a, b in pieces(borders, _PIECE)]
        ids, counts = zip((np.zeros(0, np.uint32), np.zeros(0, np.int64)), *parts, strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(borders) - 1, np.int64)
        cuts = _cuts(data, borders)
        starts, ends = cuts[:-1], cuts[1:]
        names, first, back = np.unique(name_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.names) > _KNOWN_PIECES:
            self.forget()
        place = np.minimum(np.searchsorted(self.names, names), max(0, len(self.names) - 1))
        new = self.names[place] != names if len(self.names) else np.ones(len(names), bool)
        if new.any():
            self._learn(data, names[new], starts[first[new]], ends[first[new]])
        known = np.searchsorted(self.names, names)
        lengths = self.lengths[known][back]
        done = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.at[known][back] - (done - lengths), lengths) + np.arange(done[-1])]
        total = np.concatenate([[0], done])[np.searchsorted(starts, borders)]
        return ids, np.diff(total)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per Python worker, so what it remembers serves all its tasks."""
    return PieceEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write all ids in ascending doc_id order under ``path``.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is a byte-level BPE file of
    the tokenizers library, read here. A null text is only the end id; a null doc_id comes first; rows that
    repeat a doc_id are written one after the other, by text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    bits = max(end_id, _encoder(tokenizer).tokenizer.get_vocab_size() - 1).bit_length()

    def encode(key, docs):
        docs = by_id(docs.sort_by("text"))
        data, borders = text_bytes(docs["text"])
        ids, counts = _encoder(tokenizer).encode(data, borders)
        ids = np.insert(ids, np.cumsum(counts), end_id)
        lengths = counts + 1
        done = np.concatenate([[0], np.cumsum(lengths)])
        packs, first = [], 0
        while first < len(lengths):
            last = max(first + 1, int(np.searchsorted(done, done[first] + _PACK_IDS, "right")) - 1)
            packs.append((first, last))
            first = last
        names = docs["doc_id"].to_pylist()
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(packs), pa.int32()),
                "pack": pa.array(range(len(packs)), pa.int32()),
                "first_id": pa.array([done[a] for a, _ in packs], pa.int64()),
                "n_ids": pa.array([done[b] - done[a] for a, b in packs], pa.int64()),
                "id_bits": pa.array([bits] * len(packs), pa.int32()),
                "doc_ids": pa.array([names[a:b] for a, b in packs], pa.list_(pa.int64())),
                "doc_lengths": pa.array([lengths[a:b] for a, b in packs], pa.list_(pa.int64())),
                "ids": pa.array([pack_ids(ids[done[a] : done[b]], bits) for a, b in packs], pa.binary()),
            }
        )

    blocks = in_blocks(docs.select("doc_id", "text"), "doc_id")
    blocks.groupBy("block").applyInArrow(encode, _PACKS).write.parquet(path)


def read_packs(spark: SparkSession, path: str) -> DataFrame:
    """The packs under ``path``, with ``start``: the ids of all packs before each, over all blocks."""
    packs = spark.read.schema(_PACKS).parquet(path)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = packs.groupBy("block").agg(F.sum("n_ids").alias("ids_here"))
    before = blocks.select("block", F.coalesce(F.sum("ids_here").over(earlier), F.lit(0)).alias("before"))
    # One number per block: packed ids never travel to meet it.
    return packs.join(F.broadcast(before), "block").withColumn("start", F.col("before") + F.col("first_id")).drop("before")


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document as the files hold it: doc_id, start (ids before it), n_tokens, ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                ids = unpack_ids(pack["ids"], pack["id_bits"], 0, pack["n_ids"]).astype("<u4")
                lengths = np.array(pack["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                checks = [crc32(ids[b - n : b]) for b, n in zip(ends, lengths, strict=True)]
                yield pa.record_batch(
                    [pa.array(pack["doc_ids"], pa.int64()), pa.array(pack["start"] + ends - lengths), pa.array(lengths), pa.array(checks, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_packs(spark, path).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
