"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Every sentence gets a probability from its
words; a document is toxic if at least one sentence is (noisy-or). Fitting that to the document labels
teaches the sentence scores, which then also point to the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from streamtally.llm.arrays import distinct, lower_ascii, name_spans, pieces, spans, text_bytes

_DIMENSIONS = 1 << 18
_PIECE = 1 << 20
_STEMS = (4, 5, 6)
_SCORED = "doc_id long, score double, offending array<string>"


@dataclass
class ToxicityModel:
    """A weight per hashed word, and the score of a sentence without known words."""

    weights: np.ndarray
    bias: float


@dataclass
class _Sentences:
    """Words and their first bytes (hashed, each once per sentence) of all sentences of some texts."""

    words: np.ndarray
    first_word: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _read(data: np.ndarray, borders: np.ndarray) -> _Sentences:
    """Sentences end at ``.``, ``!``, ``?`` or a line end; words are runs of letters, digits and non-ASCII."""
    low = lower_ascii(data)
    lettered = ((low - np.uint8(97)) < 26) | ((low - np.uint8(48)) < 10) | (low >= 128)
    starts, ends, _ = spans(lettered, borders)
    s_starts, s_ends, by_text = spans((low != 46) & (low != 33) & (low != 63) & (low != 10), borders)
    sentence = np.searchsorted(s_starts, starts, "right") - 1
    parts = [ends, *(np.minimum(ends, starts + n) for n in _STEMS)]
    hashed = [(name_spans(low, starts, to) >> np.uint64(46)).astype(np.int64) for to in parts]
    both = distinct(np.concatenate([sentence * _DIMENSIONS + h for h in hashed]))
    sentence, words = both // _DIMENSIONS, both % _DIMENSIONS
    text = np.repeat(np.arange(len(borders) - 1), np.diff(by_text))
    return _Sentences(words, np.searchsorted(sentence, np.arange(len(s_starts) + 1)), text, s_starts, s_ends)


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[borders[1:]] - total[borders[:-1]]


def _scores(logits: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities, and the noisy-or of each text's."""
    chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    none = np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), texts)
    return chance, -np.expm1(none)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, steps: int = 40, least_share: float = 0.002) -> ToxicityModel:
    """Learn word weights from labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; null is skipped, of several
    labels the largest counts). At most ``sample`` labelled documents are used, the same ones in every run,
    chosen by a hash of their id; words in fewer than ``least_share`` of them (or in only two) get no weight. Without labels
    every score is near 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_toxic").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = np.array(rows["_toxic"].to_pylist(), dtype=np.float64)
    return _fit(*text_bytes(rows["text"]), toxic, steps, least_share)


def _fit(data: np.ndarray, borders: np.ndarray, toxic: np.ndarray, steps: int, least_share: float) -> ToxicityModel:
    weights, bias = np.zeros(_DIMENSIONS), -6.0
    in_docs, in_toxic = np.zeros(_DIMENSIONS), np.zeros(_DIMENSIONS)
    parts = []
    for first, last in pieces(borders, _PIECE):
        read = _read(data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])
        sentence = np.repeat(np.arange(len(read.text)), np.diff(read.first_word))
        in_text = distinct(read.text[sentence] * _DIMENSIONS + read.words)
        in_docs += np.bincount(in_text % _DIMENSIONS, minlength=_DIMENSIONS)
        in_toxic += np.bincount(in_text % _DIMENSIONS, toxic[first + in_text // _DIMENSIONS], _DIMENSIONS)
        parts.append((read.words.astype(np.int32), read.first_word.astype(np.int32), read.text.astype(np.int32), toxic[first:last]))
    if not in_docs.any():
        return ToxicityModel(weights.astype(np.float32), bias)

    # Start from how much likelier each word makes a toxic document, as the fit alone finds rare words slowly.
    # Weights are never negative, so words that make it no likelier are left out.
    prior, rate = (toxic.sum() + 1) / (len(toxic) + 2), (in_toxic + 0.1) / (in_docs + 2)
    odds = np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))
    start = np.maximum(0, odds) * (in_docs >= max(3, least_share * len(toxic)))
    known = np.flatnonzero(start)
    number = np.full(_DIMENSIONS, -1, np.int32)
    number[known] = np.arange(len(known))
    for i, (words, first_word, text, labels) in enumerate(parts):
        words = number[words]
        kept = np.concatenate([[0], np.cumsum(words >= 0)])
        parts[i] = words[words >= 0], kept[first_word], text, labels

    # One part of the texts at a time, so that a step needs little memory beside the words themselves.
    fitted = start[known]
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        slope = np.append(0.01 * fitted + 1.0, 0.0)
        for words, first_word, text, labels in parts:
            chance, any_ = _scores(_sums(fitted[words], first_word) + bias, text, len(labels))
            any_ = np.maximum(any_, 1e-9)
            pull = chance * ((any_ - labels) / np.where(labels > 0, any_, 1.0) * (labels > 0) + (labels <= 0))[text]
            slope[:-1] += np.bincount(words, np.repeat(pull, np.diff(first_word)), len(known))
            slope[-1] += pull.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        # Words can only make a sentence likelier to be toxic, so harmless company never hides an insult.
        fitted = np.maximum(0, fitted - move[:-1])
        bias -= move[-1]
    weights[known] = fitted
    return ToxicityModel(weights.astype(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), offending (its sentences that alone reach ``threshold``).

    One row per row of ``docs``. A text that is null or has no words scores 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = _score_texts(batch["text"], model, threshold)
            yield pa.record_batch([batch["doc_id"], scores, offending], names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(score, _SCORED)


def with_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Every row of ``docs`` as it is, in the struct ``document``, beside score and offending as in ``score_toxicity``.

    Texts stay where they are read: nothing is shuffled to bring them and their scores together.
    """
    rows = docs.select(F.struct("*").alias("document"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = _score_texts(batch["document"].field("text"), model, threshold)
            yield pa.record_batch([batch["document"], scores, offending], names=["document", "score", "offending"])

    return rows.mapInArrow(score, StructType([*rows.schema]).add("score", "double").add("offending", ArrayType(StringType())))


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> tuple[pa.Array, pa.Array]:
    """The score of each text, and its sentences that alone reach ``threshold``."""
    data, borders = text_bytes(pa.chunked_array([texts]))
    scores, offending = [], []
    for first, last in pieces(borders, _PIECE):
        part, cuts = data[borders[first] : borders[last]], borders[first : last + 1] - borders[first]
        read = _read(part, cuts)
        logits = _sums(model.weights[read.words], read.first_word) + model.bias
        logits[np.diff(read.first_word) == 0] = -30
        chance, any_ = _scores(logits, read.text, last - first)
        scores.append(np.clip(any_, 0, 1))
        found: list[list[str]] = [[] for _ in range(last - first)]
        for i in np.flatnonzero(chance >= threshold):
            found[read.text[i]].append(part[read.start[i] : read.end[i]].tobytes().decode("utf-8", "replace").strip())
        offending += found
    return pa.array(np.concatenate([np.zeros(0), *scores])), pa.array(offending, pa.list_(pa.string()))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
