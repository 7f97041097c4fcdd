"""Document quality learnt from trusted positives and unlabelled text.

A linear model on the mix of characters and on word repetition minimises the non-negative
unbiased risk: the loss of positives against both classes and that of unlabelled text against the
negative class, weighted by the share of good documents, with the estimated risk on negatives
never counted below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import split_words, word_hashes

# Classes of UTF-8 bytes: letters by case, digits, spaces, line ends, sentence marks, quotes and
# brackets, each common ASCII symbol on its own, other ASCII, and parts of other characters.
_KINDS = [bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t", b"\n\r\x0b\x0c", b".,;:", b"?", b"!",
          b"'\"()[]{}", b"-_/", b"#*", b"$%", b"&", b"|<>", None, bytes(range(128, 256))]
_KIND = np.full(256, 14, np.uint8)
for _i, _bytes in enumerate(_KINDS):
    if _bytes:
        _KIND[list(_bytes)] = _i
N_FEATURES = 256 + 5


def features(text: str | None) -> np.ndarray:
    """Numbers from 0 to about 1 that describe a text of any length; all zero for an empty one."""
    found = np.zeros(N_FEATURES, np.float32)
    kinds = _KIND[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    if not len(kinds):
        return found
    pairs = np.bincount(kinds[:-1] * np.uint16(16) + kinds[1:], minlength=256)
    found[:256] = np.sqrt(pairs / len(kinds))
    words = word_hashes(split_words(text))
    n = max(len(words), 1)
    found[256] = 1.0
    found[257] = np.log1p(len(words)) / 10
    found[258] = 1 / np.sqrt(n)
    found[259] = np.sqrt(np.count_nonzero(words[1:] == words[:-1]) / n)
    found[260] = np.sqrt(1 - len(np.unique(words)) / n)
    return found


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500, rate: float = 0.1,
        decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative risk with logistic loss, by Adam on all rows."""
    weights = np.zeros(positive.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) for rows in (positive, unlabelled))
        as_positive = -prior * (positive.T @ (1 - p)) / len(p)
        as_negative = unlabelled.T @ u / len(u) - prior * (positive.T @ p) / len(p)
        risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        slope = (as_positive + as_negative if risk >= 0 else -as_negative) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= np.float32(rate) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def _sample(texts: DataFrame, most: int) -> np.ndarray:
    """Features of about ``most`` of the rows, chosen by a hash of their doc_id."""
    share = most / max(texts.count(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())], names=["x"])

    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < F.lit(int(share * 2**31)))
    rows = chosen.select("text").mapInArrow(run, "x binary").toArrow()["x"].to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> np.ndarray | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Uses about ``most`` documents labelled 1 and as many of the unlabelled ones. The labels' share
    of 1 estimates that of good documents. None without positives or unlabelled text.
    """
    known = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    texts = docs.select("doc_id", "text")
    positive = _sample(texts.join(known.where("quality = 1"), "doc_id", "left_semi"), most)
    unlabelled = _sample(texts.join(known, "doc_id", "left_anti"), most)
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, min(prior, 0.99))


def score_quality(docs: DataFrame, model: np.ndarray | None) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, higher for better text; reads ``text`` only.

    Null and empty texts are scored alike; without a model every text gets 0.5. A column of that
    name is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")
    weights = np.zeros(N_FEATURES, np.float32) if model is None else model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.array([features(text.as_py()) @ weights for text in batch.column(at)], float)
            yield batch.append_column("quality_score", pa.array(1 / (1 + np.exp(-value))))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))
