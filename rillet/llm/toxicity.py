"""Toxicity of texts by their nearest labelled examples.

A text's terms are its words and their first four to eight letters, so inflected forms meet. Only terms
that toxic examples use more often than chance explains are kept. Examples are TF-IDF vectors of
them in an inverted index of blocks, each with every term's largest weight there. A search goes
through the blocks by the highest cosine they allow and stops once no block can improve the result,
so it finds the exact nearest examples. They vote by their cosine; a step function learnt on the
examples, each judged by the others, turns votes into probabilities.

The index holds at most ``most`` examples of ``MOST_TERMS`` terms. Every worker gets a copy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import shingle_set
from rillet.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 6, 7, 8)
MOST_TERMS = 4096
BLOCK = 256
NEAREST = 15


def term_counts(text: str | None, known: dict[str, int] | None = None, starts: set[str] | None = None) -> Counter:
    """How often each term occurs; with ``known``, of those terms only. A word's beginning ends in ``*``."""
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        if starts is not None and word[:BEGINNINGS[0]] not in starts:
            continue
        for term in (word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) > k)):
            if known is None or term in known:
                found[term] += n
    return found


# ---------------------------------------------------------------- the index

@dataclass
class Examples:
    """Postings by term and example; ``at`` has where each term's postings in each block begin."""
    terms: dict[str, int]
    starts: set[str]
    rarity: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    at: np.ndarray
    most: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def vector(self, found: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """A text's terms and their weights, of length one."""
        terms = np.fromiter((self.terms[t] for t in found), np.int64, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.rarity[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-300)

    def nearest(self, found_terms: dict[str, int], but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples with a term in common and their cosines, nearest first; of equally
        near ones the earlier. The example numbered ``but`` is passed over."""
        terms, weights = self.vector(found_terms)
        bounds = weights @ self.most[terms]
        found, near = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == NEAREST and bounds[block] < near[-1] - 1e-9:
                break
            cosine = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                part = slice(self.at[term, block], self.at[term, block + 1])
                cosine[self.example[part] - block * BLOCK] += weight * self.weight[part]
            inside = np.flatnonzero(cosine)
            inside = inside[inside + block * BLOCK != but]
            found, near = np.append(found, inside + block * BLOCK), np.append(near, cosine[inside])
            order = np.lexsort((found, -np.round(near, 9)))[:NEAREST]
            found, near = found[order], near[order]
        return found, near

    def vote(self, found_terms: dict[str, int], but: int = -1) -> tuple[float, np.ndarray]:
        """The nearest examples' toxic share by squared cosine, and their numbers; 0 if there are none."""
        found, near = self.nearest(found_terms, but)
        return float(near**2 @ self.toxic[found] / (near @ near)) if len(found) else 0.0, found

    def probability(self, votes: np.ndarray) -> np.ndarray:
        limits, values = self.steps
        return values[np.searchsorted(limits, votes, side="right") - 1]


def build_index(terms: dict[str, int], counts: list[dict[str, int]], ids: np.ndarray, toxic: np.ndarray) -> Examples:
    """Index of examples with their term counts; each term's place is its number in ``terms``."""
    pairs = np.array([(terms[t], i, n) for i, c in enumerate(counts) for t, n in c.items()], np.int64).reshape(-1, 3)
    term, example, n = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].T
    rarity = np.log((1 + len(ids)) / (1 + np.bincount(term, minlength=len(terms)))) + 1
    weight = (1 + np.log(n)) * rarity[term]
    weight /= np.sqrt(np.bincount(example, weight**2, len(ids)))[example]
    blocks = -(-len(ids) // BLOCK)
    most = np.zeros((len(terms), blocks))
    np.maximum.at(most, (term, example // BLOCK), weight)
    at = np.searchsorted(term * blocks + example // BLOCK, np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    return Examples(terms, {t[:BEGINNINGS[0]].rstrip("*") for t in terms}, rarity, example, weight, at, most, ids, toxic)


def rising_steps(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels: where each step begins, and its toxic share.
    Neighbouring steps are joined while the earlier has the higher share."""
    limits, place = np.unique(votes, return_inverse=True)
    steps: list[list[float]] = []
    for limit, bad, n in zip(limits, np.bincount(place, toxic), np.bincount(place), strict=True):
        steps.append([limit, bad, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, bad, n = steps.pop()
            steps[-1][1] += bad
            steps[-1][2] += n
    start, bad, n = np.array(steps).T
    start[0] = 0.0
    # One more example of average toxicity keeps small steps from certainty.
    return start, np.maximum.accumulate((bad + toxic.mean()) / (n + 1))


# ---------------------------------------------------------------- Spark jobs

def without_copies(examples: DataFrame) -> DataFrame:
    """One example of those whose smallest or largest five-word shingle is the same. Copies of a text
    would otherwise make its rare words look telling."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            for name, at in (("least", 0), ("most", -1)):
                batch = batch.append_column(name, pa.array([int(s[at].view(np.int64)) if len(s) else 0 for s in sets], pa.int64()))
            yield batch

    marked = examples.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, text string, toxic int, least long, most long")
    for mark in ("least", "most"):
        first = F.min_by(F.struct("doc_id", "text", "least", "most"), F.struct("doc_id", "text"))
        marked = marked.groupBy(F.col(mark).alias("_mark")).agg(first.alias("d"), F.max("toxic").alias("toxic")).select("d.*", "toxic")
    return marked.select("doc_id", "text", "toxic")


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms that more toxic examples hold than chance explains, by the likelihood ratio, at most MOST_TERMS.

    Among n terms without any meaning the highest ratio is about 2 ln n, so a term must exceed that.
    """
    schema = "toxic int, terms array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                terms = pa.array([list(term_counts(text)) for text in part.column("text").to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), terms], names=["toxic", "terms"])

    held = examples.select("toxic", "text").mapInArrow(run, schema)
    counts = materialize(held.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                         .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n >= 3"), "toxic-terms")
    bad_all, n_all = examples.agg(F.sum("toxic"), F.count("*")).first()
    share = bad_all / n_all

    def part(k, n, p):  # k ln(k / np), 0 for k = 0
        return F.when(k > 0, k * F.log(k / (n * F.lit(p)))).otherwise(0.0)

    bad, n = F.col("bad"), F.col("n")
    inside = part(bad, n, share) + part(n - bad, n, 1 - share)
    outside = part(bad_all - bad, n_all - n, share) + part((n_all - bad_all) - (n - bad), n_all - n, 1 - share)
    ratio = 2 * (inside + F.when(n < n_all, outside).otherwise(0.0))
    chosen = (counts.select("term", ratio.alias("ratio"), (bad > n * share).alias("more"))
              .where(F.col("more") & (F.col("ratio") > 2 * log(max(counts.count(), 1)) + 6)).orderBy(F.desc("ratio"), "term").limit(MOST_TERMS))
    return [row.term for row in chosen.collect()]


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> Examples | None:
    """An index of about ``most`` labelled documents, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Copies and near copies count once, as toxic if any label says so. None without a toxic and a clean example.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(most / max(known.count(), 1), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < F.lit(int(share * 2**31)))
    examples = materialize(without_copies(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id")), "toxic-examples")
    if examples.select("toxic").distinct().count() < 2:
        return None
    terms = {term: i for i, term in enumerate(telling_terms(examples))}
    starts = {t[:BEGINNINGS[0]].rstrip("*") for t in terms}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(term_counts(text, terms, starts).items()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.map_(pa.string(), pa.int64()))],
                                             names=["doc_id", "toxic", "found"])

    rows = examples.mapInArrow(count, "doc_id long, toxic int, found map<string, long>").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["doc_id"], row["toxic"], row["found"]))
    counts = [dict(row["found"]) for row in rows]
    index = build_index(terms, counts, np.array([row["doc_id"] for row in rows]), np.array([row["toxic"] for row in rows], float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [index.vote(counts[i], but=i)[0] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.float64())], names=["i", "vote"])

    votes = docs.sparkSession.range(0, len(rows), 1, 24).mapInArrow(judge, "i long, vote double").toArrow().sort_by("i")["vote"].to_numpy()
    index.steps = rising_steps(votes, index.toxic)
    return index


def score_toxicity(docs: DataFrame, index: Examples | None) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic_like``, the doc_ids of up to three nearest
    examples as evidence; reads ``text`` only.

    Null and empty texts, and those without any telling term, have no near example and get the toxic
    share of such examples. Without an index every text gets 0.5. Columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_like")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if index is None:
                scores, like = np.full(len(batch), 0.5), [[]] * len(batch)
            else:
                found = [index.vote(term_counts(text.as_py(), index.terms, index.starts)) for text in batch.column(at)]
                scores, like = index.probability(np.array([vote for vote, _ in found])), [index.ids[near[:3]] for _, near in found]
            yield batch.append_column("toxicity", pa.array(scores)).append_column("toxic_like", pa.array(like, pa.list_(pa.int64())))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()),
                                              T.StructField("toxic_like", T.ArrayType(T.LongType()))]))
