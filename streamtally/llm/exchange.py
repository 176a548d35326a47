"""Asking, for very many 64-bit keys, whether other parts of the table hold them too.

Documents are dealt into blocks by ranges of their id, so block numbers follow the id order. Each block
sends its distinct keys, sorted and Golomb-coded, to the owners of the key ranges; an owner sees every
key of its range once per block and answers with one bit per key. A key that a third of all documents
share therefore costs one entry per block, and only bits travel back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.arrays import distinct

T = TypeVar("T")

_SENT = "owner int, block int, question int, keys binary"
_ANSWERED = "block int, owner int, question int, bits binary"
# Each block sends to each owner, so a table has no more owners than this many bytes of text each.
_OWNER_TEXT = 1 << 21


def encode_sorted(keys: np.ndarray) -> bytes:
    """Golomb code (power-of-two divisor) of ascending distinct 64-bit keys.

    Differences are split at the bit width of their mean: quotients in unary, remainders in fixed width.
    Zero bits at the end of all differences, as between shortened keys, are left out.
    """
    if not len(keys):
        return b""
    steps = np.diff(keys)
    bits = int(np.bitwise_or.reduce(steps)) if len(steps) else 1
    zeros = (bits & -bits).bit_length() - 1
    steps >>= np.uint64(zeros)
    width = max(0, ((int(keys[-1] - keys[0]) >> zeros) // max(1, len(steps))).bit_length() - 1)
    quotient = (steps >> np.uint64(width)).astype(np.int64)
    rest = steps & np.uint64((1 << width) - 1)
    unary = np.zeros(int(quotient.sum()) + len(steps), np.uint8)
    unary[np.cumsum(quotient + 1) - 1] = 1
    whole, odd = divmod(width, 8)
    low = np.ascontiguousarray(rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :whole])
    high = (rest >> np.uint64(8 * whole)).astype(np.uint8)
    packed = np.packbits(np.unpackbits(high[:, None], axis=1)[:, 8 - odd :]) if odd else np.zeros(0, np.uint8)
    head = np.array([len(keys), width, zeros, len(unary), int(keys[0])], "<u8")
    return b"".join(x.tobytes() for x in (head, np.packbits(unary), low, packed))


def decode_sorted(code: bytes) -> np.ndarray:
    """The keys that ``encode_sorted`` packed."""
    if not len(code):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(code, np.uint8)
    n, width, zeros, bits, first = (int(x) for x in raw[:40].view("<u8"))
    steps, at = n - 1, 40 + (bits + 7) // 8
    ones = np.flatnonzero(np.unpackbits(raw[40:at], count=bits))
    quotient = np.diff(ones, prepend=-1) - 1
    whole, odd = divmod(width, 8)
    rest = np.zeros((steps, 8), np.uint8)
    rest[:, :whole] = raw[at : at + steps * whole].reshape(steps, whole)
    if odd:
        high = np.zeros((steps, 8), np.uint8)
        high[:, 8 - odd :] = np.unpackbits(raw[at + steps * whole :], count=steps * odd).reshape(steps, odd)
        rest[:, whole] = np.packbits(high, axis=1)[:, 0]
    keys = np.empty(n, np.uint64)
    keys[0] = first
    keys[1:] = ((quotient.astype(np.uint64) << np.uint64(width)) + rest.view("<u8")[:, 0]) << np.uint64(zeros)
    return np.cumsum(keys, dtype=np.uint64)


def in_blocks(docs: DataFrame, order: str, per_partition: int = 2) -> DataFrame:
    """Add ``block``: ranges of ``order`` with about equally many rows, null in the first; then deal by it.

    The number of blocks follows ``spark.sql.shuffle.partitions``, which is sized to the data. Only the
    borders (one number per block) reach the driver. Rows with equal ``order`` share a block.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _deal(docs, order, max(2, partitions * per_partition))


def _deal(docs: DataFrame, order: str, count: int) -> DataFrame:
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = [i / count for i in range(1, count)]
    found = docs.agg(F.percentile_approx(order, at, 20 * count).alias("at")).first()["at"] or [0]
    splits = [float("-inf"), *sorted({float(x) for x in found if x is not None}), float("inf")]
    value = F.coalesce(F.col(order).cast("double"), F.lit(float("-inf")))
    placed = Bucketizer(splits=splits, inputCol="_order", outputCol="_block").transform(docs.withColumn("_order", value))
    placed = placed.withColumn("block", F.col("_block").cast("int")).drop("_order", "_block")
    return placed.repartition(partitions, "block")


def shortened(keys: np.ndarray, bits: int = 40) -> np.ndarray:
    """The first ``bits`` bits of each key: about half the bytes to send, enough where a rare false match does no harm."""
    return keys & np.uint64((1 << 64) - (1 << 64 - bits))


Answers = list[tuple[np.ndarray, np.ndarray]]


def lookup(keys: np.ndarray, answer: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The answered bit of each key; keys may repeat and come in any order."""
    asked, bits = answer
    if not len(asked):
        return np.zeros(len(keys), bool)
    # Searching in ascending order stays in the processor's cache.
    order = np.argsort(keys)
    found = np.empty((len(keys), *bits.shape[1:]), bool)
    found[order] = bits[np.searchsorted(asked, keys[order])]
    return found


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once in this array."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def by_id(docs: pa.Table) -> pa.Table:
    """The block's documents in ascending doc_id order, null first."""
    return docs.take(pc.sort_indices(docs["doc_id"], null_placement="at_start"))


def _owner_borders(owners: int) -> np.ndarray:
    return np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)


def _sender(read, earlier_asks: Sequence, ask, question: int, owners: int):
    def send(key, docs, answers):
        rows = []
        if docs.num_rows:
            state = read(docs)
            keys = distinct(ask(state, _replay(state, earlier_asks, answers)))
            cuts = [0, *np.searchsorted(keys, _owner_borders(owners)), len(keys)]
            rows = [(o, keys[a:b]) for o, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.table(
            {
                "owner": pa.array([o for o, _ in rows], pa.int32()),
                "block": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                "question": pa.array([question] * len(rows), pa.int32()),
                "keys": pa.array([encode_sorted(k) for _, k in rows], pa.binary()),
            }
        )

    def send_first(key, docs):
        return send(key, docs, None)

    return send if question else send_first


def _replay(state, asks: Sequence, answers: pa.Table | None) -> Answers:
    """The keys that this block asked in each earlier question, with the bits that came back."""
    known: Answers = []
    by_question: dict[int, list] = {}
    for row in answers.to_pylist() if answers is not None else []:
        by_question.setdefault(row["question"], []).append((row["owner"], row["bits"]))
    for question, ask in enumerate(asks):
        keys = distinct(ask(state, known))
        bits = [np.zeros(0, bool)]
        for _, packed in sorted(by_question.get(question, [])):
            count, *_ = np.frombuffer(packed[:8], "<u8")
            bits.append(np.unpackbits(np.frombuffer(packed[8:], np.uint8), count=int(count)).astype(bool))
        found = np.concatenate(bits)
        known.append((keys, found.reshape(-1, 2) if len(found) > len(keys) else found))
    return known


def _answerer(earlier_only: bool | None):
    def answer(sent):
        sent = sent.sort_by("block")
        coded = [decode_sorted(x.as_buffer()) for x in sent["keys"].combine_chunks()]
        sizes = np.array([len(x) for x in coded])
        keys = np.concatenate(coded)
        del coded
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        held = np.zeros(len(keys), bool)
        held[order[1:]] = same
        earlier = held.copy() if earlier_only is None else None
        if not earlier_only:
            held[order[:-1]] |= same
        if earlier is not None:
            held = np.stack([held, earlier], axis=1)
        bits = [np.array([x.size], "<u8").tobytes() + np.packbits(x).tobytes() for x in np.split(held, np.cumsum(sizes)[:-1])]
        return pa.table({"block": sent["block"], "owner": sent["owner"], "question": sent["question"], "bits": pa.array(bits, pa.binary())})

    return answer


def _owners(docs: DataFrame) -> int:
    """How many tasks answer: one per shuffle partition, fewer for a small table."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    return min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _OWNER_TEXT + 1)


def ask_all(
    docs: DataFrame,
    read: Callable[[pa.Table], T],
    questions: Sequence[tuple[Callable[[T, Answers], np.ndarray], bool | None]],
    finish: Callable[[T, Answers], pa.Table],
    schema: str,
) -> DataFrame:
    """Put questions about keys to all blocks of ``docs`` (doc_id, text) in turn, then finish each with all answers.

    ``read(docs)`` prepares a block, once per task. A question is (keys, earlier_only): ``keys(prepared,
    answers so far)`` gives the block's 64-bit keys, and each comes back with a bit: whether another block
    holds it too, or with ``earlier_only`` whether a block of smaller ids does; None gives both bits. ``finish(prepared,
    answers)`` returns the block's result rows.
    """
    partitions, owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), _owners(docs)
    blocks = _deal(docs, "doc_id", 2 * owners)
    answers, asks = None, []
    for question, (ask, earlier_only) in enumerate(questions):
        send = _sender(read, list(asks), ask, question, owners)
        documents = blocks.groupBy("block")
        sent = documents.cogroup(answers.groupBy("block")) if asks else documents
        got = sent.applyInArrow(send, _SENT).groupBy("owner").applyInArrow(_answerer(earlier_only), _ANSWERED)
        got = got.repartition(partitions, "block")
        answers = answers.unionByName(got) if asks else got
        asks.append(ask)

    def end(docs, answered):
        state = read(docs)
        return finish(state, _replay(state, asks, answered))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(end, schema)
