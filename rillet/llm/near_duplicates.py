"""Near-duplicate documents by SetSketch registers, banding and full verification.

Every document's set of word shingles becomes a sketch: register i keeps the smallest of the
set's exponential hash values under the i-th hash function, on an exponentially spaced and
truncated scale. Sketches of two sets merge into that of their union by the larger register.
Documents that agree on all registers of a band are candidates; the likelihood of the registers'
order, given both set sizes, estimates their similarity; pairs near the threshold are compared on
their full sets.

Documents with equal sets count as one node throughout. Within a band's bucket each node is first
compared only with the bucket's most central one, which links most copies of a text in linear work.
Nodes of a bucket that are then still in different components are compared with one another, in
blocks of bounded size that return only the pairs likely to be linked, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.words import shingle_set
from rillet.session import materialize

REGISTERS = 256
# Registers for documents that are compared with many others; twice as exact as the usual ones.
FINE_REGISTERS = 1024
BANDS = 32
BAND_ROWS = 4
# Nodes of a bucket that meet in one task at a time.
BLOCK = 1024
BASE = 1.001
SCALE = 20.0
TOP = 65535
# Standard errors that an estimate may lie below the threshold before a pair is dismissed
# without reading its sets.
MARGIN = 4.0

_SEEDS = np.random.default_rng(20240304).integers(1, 2**63, (2, FINE_REGISTERS), np.uint64)
_XOR, _ODD = _SEEDS[0][:, None], _SEEDS[1][:, None] | np.uint64(1)


def registers(shingles: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """The sketch of a non-empty set, as ``count`` unsigned 16-bit numbers.

    A shorter sketch of the same set is the beginning of a longer one.
    """
    least = np.full(count, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[None, at:at + 2048]
        np.minimum(least, ((part ^ _XOR[:count]) * _ODD[:count]).min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(exponential / SCALE) / np.log(BASE)) + TOP // 4, 0, TOP).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def estimate(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches (one per row), given the set sizes."""
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    share = (left_size / (left_size + right_size))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    similarity = np.linspace(0, 1, 101)[None, :] * most

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    up = np.clip(chance(share - (1 - share) * similarity), 1e-12, 1)
    down = np.clip(chance(1 - share - share * similarity), 1e-12, 1)
    same = np.clip(1 - up - down, 1e-12, 1)
    likelihood = above * np.log(up) + below * np.log(down) + (left.shape[1] - above - below) * np.log(same)
    return similarity[np.arange(len(similarity)), likelihood.argmax(axis=1)]


def set_key(shingles: np.ndarray) -> bytes | None:
    """Equal for equal sets; null for an empty one."""
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketch_documents(docs: DataFrame, words: int = 5, count: int = REGISTERS) -> DataFrame:
    """``doc_id, n_shingles, node, sketch`` per row; node and sketch are null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                nodes.append(set_key(shingles))
                sketches.append(registers(shingles, count).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "node", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, node binary, sketch binary")


def band_rows(nodes: DataFrame) -> DataFrame:
    """A row for each node and band; ``bucket`` stands for the band and its register values."""
    width = 2 * BAND_ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width))))
    return nodes.select("node", F.posexplode(bands).alias("band", "bucket"))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """The rows of buckets with several nodes, each with its bucket's size ``n`` and ``pivot``.

    The pivot is the node that meets the most others over all its buckets: the text that the
    copies in a bucket were made from meets more of them than any copy does.
    """
    bands = band_rows(nodes)
    counts = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = materialize(bands.join(counts, "bucket"), "shared-buckets")
    met = rows.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = rows.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).node.alias("pivot"))
    return rows.join(pivots, "bucket")


def likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose sketches do not rule out the threshold."""
    margin = MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS)
                               for i in (4, 5))
                sizes = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (6, 7))
                keep = estimate(left, right, *sizes) >= threshold - margin
                yield batch.select([0, 1, 2, 3]).filter(pa.array(keep))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("first_id").alias(f"{name}_id"),
                            F.col("sketch").alias(f"{name}_sketch"), F.col("n_shingles").alias(f"{name}_size"))

    fits = F.least("a_size", "b_size") >= F.lit(threshold) * F.greatest("a_size", "b_size")
    return (pairs.join(side("b"), "b").join(side("a"), "a").where(fits)
            .select("a", "b", "a_id", "b_id", "a_sketch", "b_sketch", "a_size", "b_size")
            .mapInArrow(run, "a binary, b binary, a_id long, b_id long"))


def across_components(placed: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs ``a, b, a_id, b_id`` of nodes that share a bucket but not a component.

    ``nodes`` holds fine sketches: among many half-similar copies they leave few pairs in doubt.

    A bucket of more than ``BLOCK`` nodes is dealt out as pairs of blocks. A pair that shares
    several bands is looked at in the first of them only.
    """
    rough, margin = (MARGIN * (threshold * (1 - threshold) / n) ** 0.5 for n in (REGISTERS, FINE_REGISTERS))

    def compare(rows: pa.Table) -> tuple[list[int], list[int]]:
        size = rows["n_shingles"].to_numpy().astype(float)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), "<u2").reshape(-1, FINE_REGISTERS)
        start = np.ascontiguousarray(sketch[:, :REGISTERS])
        part = np.unique(np.array(rows["component"].to_pylist(), object), return_inverse=True)[1]
        block, band = rows["block"].to_numpy(), rows["band"][0].as_py()
        within = rows["low"][0] == rows["high"][0]
        left, right = [], []
        for i in range(len(size)):
            other = np.arange(i + 1, len(size))
            fits = (part[other] != part[i]) & (np.minimum(size[other], size[i]) >= threshold * np.maximum(size[other], size[i]))
            if not within:
                fits &= block[other] != block[i]
            other = other[fits]
            same = start[other] == start[i]
            close = same.mean(axis=1) >= threshold - rough
            other, same = other[close], same[close]
            first = same[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)
            other = other[first == band]
            if len(other):
                guess = estimate(sketch[other], sketch[i], size[other], size[i])
                found = other[guess >= threshold - margin]
                left += [i] * len(found)
                right += found.tolist()
        return left, right

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            parts = [x for x in (held, batch and pa.Table.from_batches([batch])) if x]
            if not parts:
                continue
            rows = pa.concat_tables(parts)
            keys = np.stack([rows[c].to_numpy() for c in ("bucket", "low", "high")])
            ends = [*(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), *[rows.num_rows] * (batch is None)]
            start = 0
            for end in ends:
                if end - start > 1:
                    group = rows.slice(start, end - start)
                    left, right = compare(group)
                    if left:
                        a, b = group.take(left), group.take(right)
                        yield from pa.table({"a": a["node"], "b": b["node"], "a_id": a["first_id"], "b_id": b["first_id"]}).to_batches()
                start = end
            held = rows.slice(start)

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (placed.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .join(nodes.select("node", "first_id", "n_shingles", "sketch"), "node")
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "band", "node", "component", "first_id", "n_shingles", "sketch"))
    return (dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(run, "a binary, b binary, a_id long, b_id long"))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the pairs whose full shingle sets reach the similarity, as edges ``a, b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sets = [], {}
            nodes = [batch.column(i).to_pylist() for i in (0, 1)]
            for row, pair in enumerate(zip(*nodes, strict=True)):
                for node, texts in zip(pair, (2, 3), strict=True):
                    if node not in sets:
                        found = shingle_set(batch.column(texts)[row].as_py(), words)
                        # A repeated doc_id brings several texts; only that of the node counts.
                        if set_key(found) == node:
                            sets[node] = found
                if pair[0] in sets and pair[1] in sets:
                    left, right = sets[pair[0]], sets[pair[1]]
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
                else:
                    keep.append(False)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(f"{name}_id"), F.col("text").alias(f"{name}_text"))

    return (pairs.join(side("b"), "b_id").join(side("a"), "a_id")
            .select("a", "b", "a_text", "b_text").mapInArrow(run, "a binary, b binary"))


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``; returns ``doc_id, n_shingles, component_id, kept`` for every row.
    ``component_id`` is the smallest doc_id that links reach, ``kept`` marks that document. Null
    and empty texts are linked with nothing. Rows that repeat a doc_id share its component_id only
    if their texts are linked; a null doc_id never names a component unless all its members have it.
    """
    spark = docs.sparkSession
    sketches = materialize(sketch_documents(docs, words), "sketches")
    nodes = materialize(sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "sketch-nodes")
    shared = materialize(shared_buckets(nodes), "pivots")

    wanted = shared.select("node").distinct().join(nodes, "node").select(F.col("first_id").alias("doc_id"))
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi"),
                        "candidate-texts")

    to_pivot = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    threshold = percent / 100
    links = materialize(confirmed(likely(to_pivot, nodes, threshold), texts, percent, words), "pivot-links")
    parts = connected_components(links)

    placed = materialize(shared.join(parts, "node", "left").select(
        "bucket", "band", "n", "node", F.coalesce("component", "node").alias("component")), "placed-nodes")
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    apart = placed.join(mixed, "bucket")
    fine = (sketch_documents(texts, words, FINE_REGISTERS).withColumnRenamed("doc_id", "first_id").dropDuplicates(["node"])
            .join(apart.select("node").distinct(), "node", "left_semi"))
    across = across_components(apart, materialize(fine, "fine-sketches"), threshold)
    more = materialize(confirmed(across, texts, percent, words), "further-links")
    known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    parts = connected_components(known.unionByName(more))

    members = sketches.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = (members.where("node IS NOT NULL").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    found = members.join(smallest, "component", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component_id).alias("kept"))
