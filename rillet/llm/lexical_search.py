"""The documents that best match each of a set of queries, by weighted common terms.

One pass over the texts notes which query terms each document has. A task then takes its documents a few
thousand at a time and answers every query there, with its ten best so far carried along:

- short posting lists, with fewer entries than there are blocks of documents, are summed term by term;
- these sums then act as one more list with a bound of its own, and all lists are read together, block
  by block. A block is skipped in every list when the lists' largest values there can't reach the
  tenth-best score.

Scores are whole numbers, so the answer doesn't depend on the order of the work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rillet.session import materialize

# ASCII letters in lower case and digits stay, other ASCII characters become spaces. Bytes of other characters stay.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
BLOCK = 128
DOCS_AT_ONCE = 8192
QUERY_BYTES = 16_000_000


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """A bounded group of queries: their ids, their terms' numbers, and how often each has a term."""
    ids: list
    terms: dict[bytes, int]
    wanted: list[tuple[np.ndarray, np.ndarray]]


def read_queries(rows: list) -> Queries:
    terms: dict[bytes, int] = {}
    wanted = []
    for row in rows:
        found = Counter(split_terms(" ".join(row.texts).encode()))
        wanted.append((np.array([terms.setdefault(t, len(terms)) for t in found], np.int64), np.array(list(found.values()), np.int64)))
    return Queries([row.item_id for row in rows], terms, wanted)


# ---------------------------------------------------------------- the index

def index_documents(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: all its terms' number, and which of
    the queries' terms it has how often."""
    numbers = queries.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = split_terms(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                n.append(len(words))
                terms.append(np.fromiter(found, np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["doc_id", "n", "terms", "counts"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms binary, counts binary").where("n > 0")


def document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each query term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "held"])

    total = np.zeros(n_terms, np.int64)
    for term, held in index.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held")).collect():
        total[term] = held
    return total


# ---------------------------------------------------------------- search within a task

class Postings:
    """The lists of one group of documents, cut into blocks."""

    def __init__(self, doc_ids: np.ndarray, n: np.ndarray, terms: list[bytes], counts: list[bytes], weights: np.ndarray, n_docs: int, n_words: int):
        self.doc_ids = doc_ids
        self.blocks = -(-len(doc_ids) // BLOCK)
        term, tf = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (terms, counts))
        doc = np.repeat(np.arange(len(doc_ids)), [len(x) // 4 for x in terms])
        order = np.argsort(term, kind="stable")
        term, self.doc, tf = term[order], doc[order], tf[order]
        length = 25 + 75 * n * n_docs // n_words
        self.value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[self.doc]))
        self.at = np.searchsorted(term * self.blocks + self.doc // BLOCK, np.arange(len(weights) * self.blocks + 1)).reshape(-1)
        self.most = np.zeros(len(weights) * self.blocks, np.int64)
        np.maximum.at(self.most, term * self.blocks + self.doc // BLOCK, self.value)
        self.most = self.most.reshape(-1, self.blocks)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: tuple[np.ndarray, np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, doc_ids) with the better ones of these documents taken in."""
        sizes = self.at[(terms + 1) * self.blocks] - self.at[terms * self.blocks]
        short = sizes <= self.blocks
        summed = np.zeros(self.blocks * BLOCK, np.int64)
        for term, times in zip(terms[short], repeats[short], strict=True):
            part = slice(self.at[term * self.blocks], self.at[(term + 1) * self.blocks])
            summed[self.doc[part]] += times * self.value[part]
        summed = summed.reshape(-1, BLOCK)
        long, times = terms[~short], repeats[~short]
        bounds = summed.max(axis=1) + times @ self.most[long]
        scores, ids = best
        for block in np.flatnonzero(bounds):
            if len(scores) == most and bounds[block] < scores[-1]:
                continue
            total = summed[block].copy()
            for start, end, n in zip(self.at[long * self.blocks + block], self.at[long * self.blocks + block + 1], times, strict=True):
                total[self.doc[start:end] - block * BLOCK] += n * self.value[start:end]
            found = np.flatnonzero(total >= (scores[-1] if len(scores) == most else 1))
            if len(found):
                scores, ids = np.append(scores, total[found]), np.append(ids, self.doc_ids[found + block * BLOCK])
                order = np.lexsort((ids, -scores))[:most]
                scores, ids = scores[order], ids[order]
        return scores, ids


# ---------------------------------------------------------------- the operator

def _search_group(docs: DataFrame, queries: Queries, most: int, schema: str, id_type: pa.DataType) -> DataFrame:
    index = materialize(index_documents(docs, queries), "query-terms")
    n_docs, n_words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = document_counts(index, len(queries.terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                lists = Postings(part.column("doc_id").to_numpy(), part.column("n").to_numpy(), part.column("terms").to_pylist(),
                                 part.column("counts").to_pylist(), weights, n_docs, n_words)
                best = [lists.search(*wanted, found, most) for wanted, found in zip(queries.wanted, best, strict=True)]
        items = [item for item, (scores, _) in zip(queries.ids, best, strict=True) for _ in scores]
        if items:
            yield pa.RecordBatch.from_arrays([pa.array(items, id_type), *(pa.array(np.concatenate([b[i] for b in best])) for i in (1, 0))],
                                             names=["item_id", "doc_id", "score"])

    return index.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents (doc_id, text) that match each item (item_id, text) best.

    Equal scores go by ascending doc_id. Items and documents without a term in common give no rows; null
    texts have no terms. An item given more than once is searched for once, by all its texts' terms.
    Each row of ``docs`` is a document, also when ids repeat; one without a doc_id takes no part.

    Items are taken in groups of bounded size, each with a pass over the documents.
    """
    texts = items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    size = F.coalesce(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t))), F.lit(0))
    groups = 1 + texts.agg(size).first()[0] // QUERY_BYTES
    kind = items.schema["item_id"].dataType
    found = None
    for group in range(groups):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id").collect()
        part = _search_group(docs, read_queries(rows), most, f"item_id {kind.simpleString()}, doc_id long, score long", to_arrow_type(kind))
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
