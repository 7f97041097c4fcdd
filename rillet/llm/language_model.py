"""Text likelihood under a bigram model whose counts lie in a log-frequency Bloom filter.

Training counts are rounded to powers of two. For a bigram of level q the filter holds the pairs
(bigram, 1) to (bigram, q); a scorer asks for one level after another until one is missing. The
filter is built in blocks by the cluster and grows with the text. It is broadcast in groups of blocks
of bounded size, with one pass over the documents for each; a token is scored in the pass that holds
its bigram's block. Word counts are exact: documents are held as chunks with a vocabulary of their
own, for which each part of the word table returns the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import mix, split_words, word_hashes
from rillet.session import materialize

CHUNK_TOKENS = 2**19
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a document, and before its first word
PROBES = 4
BITS = 8
BLOCK_KEYS = 2**18
KEY_BYTES = 5
# Pseudo-counts that the word distribution adds to those of each history.
SMOOTHING = 300.0
CHUNKS = ("chunk long, doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, words binary")


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, training) as rows of about ``CHUNK_TOKENS`` tokens each.

    ``words`` numbers each token in the chunk's sorted ``vocabulary`` of hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, training, tokens, held = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            vocabulary, words = np.unique(np.concatenate(tokens), return_inverse=True)
            planes = words.astype("<u4").view(np.uint8).reshape(-1, 4).T  # high bytes are alike and compress well
            columns = [[number], [doc_ids], [training], [[len(x) for x in tokens]], [vocabulary.tobytes()], [_pack(np.ascontiguousarray(planes))]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["chunk", "doc_ids", "training", "lengths", "vocabulary", "words"])

        for batch in batches:
            for doc_id, text, train in zip(*batch.columns, strict=True):
                doc_ids.append(doc_id.as_py())
                training.append(train.as_py())
                tokens.append(np.append(word_hashes(split_words(text.as_py())), END))
                held += len(tokens[-1])
                if held >= CHUNK_TOKENS:
                    yield chunk()
                    doc_ids, training, tokens, held, number = [], [], [], 0, number + 1
        if tokens:
            yield chunk()

    return docs.select(F.col("doc_id").cast("long"), "text", "training").mapInArrow(run, CHUNKS)


class Chunk:
    def __init__(self, row: dict):
        self.doc_ids, self.lengths = row["doc_ids"], np.array(row["lengths"])
        self.vocabulary = np.frombuffer(row["vocabulary"], "<u8")
        planes = _unpack(row["words"], "u1").reshape(4, -1)
        self.words = np.ascontiguousarray(planes.T).view("<u4").reshape(-1)
        self.starts = np.cumsum([0, *self.lengths[:-1]])
        self.training = np.repeat(np.array(row["training"], bool), self.lengths)
        self.end = int(np.searchsorted(self.vocabulary, END))
        self.before = np.roll(self.words, 1)
        self.before[self.starts] = self.end

    def bigrams(self) -> np.ndarray:
        return mix(self.vocabulary[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.words])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def word_counts(chunks: DataFrame, parts: int) -> DataFrame:
    """Training counts of each chunk's vocabulary: ``chunk, part, counts, distinct, tokens``.

    The word table is split into ``parts`` by hash; ``distinct`` and ``tokens`` describe the whole part.
    """
    asked = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
    told = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("counts", pa.binary()), ("distinct", pa.int64()), ("tokens", pa.int64())])
    width = np.uint64(2**64 // parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            counts = np.bincount(chunk.words[chunk.training], minlength=len(chunk.vocabulary)).astype("<u4")
            owner = np.minimum(chunk.vocabulary // width, np.uint64(parts - 1)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            found = [(int(owner[a]), row["chunk"], chunk.vocabulary[a:b].tobytes(), _pack(counts[a:b]))
                     for a, b in zip(cuts, [*cuts[1:], len(owner)])]
            yield from _table(asked, found).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, "<u8") for x in table["hashes"].to_pylist()]
        counts = np.concatenate([_unpack(x, "<u4") for x in table["counts"].to_pylist()])
        known, at = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(at, counts, len(known)).astype("<u8")
        ends = np.cumsum([0, *map(len, hashes)])
        return _table(told, [(chunk, part, _pack(total[at[a:b]]), int((total > 0).sum()), int(total.sum()))
                             for chunk, part, a, b in zip(table["chunk"].to_pylist(), table["part"].to_pylist(), ends, ends[1:])])

    return (chunks.mapInArrow(ask, "part long, chunk long, hashes binary, counts binary").groupBy("part")
            .applyInArrow(answer, "chunk long, part long, counts binary, distinct long, tokens long"))


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of each (key, level) in a block of ``size`` bits, one row for each probe."""
    first = mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % 2**64))
    step = (first >> np.uint64(32)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) % np.uint64(size) for i in range(PROBES)]).astype(np.int64)


def levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1


def build_block(keys: np.ndarray, counts: np.ndarray, bits: float) -> np.ndarray:
    """Packed bits for distinct keys, ``bits`` for each level of each key."""
    level = levels(counts)
    place = np.zeros(-(-max(int(level.sum() * bits), 8) // 8) * 8, bool)
    for at in range(1, int(level.max(initial=0)) + 1):
        place[_bits(keys[level >= at], at, len(place))] = True
    return np.packbits(place)


class Filter:
    """Neighbouring blocks of ``total``, from number ``first`` on; a key's hash names its block."""

    def __init__(self, blocks: list[bytes], first: int = 0, total: int | None = None):
        self.first, self.total = first, total or len(blocks)
        self.starts = np.cumsum([0, *map(len, blocks)])
        self.data = np.frombuffer(b"".join(blocks), np.uint8)

    def _block(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.total)).astype(np.int64) - self.first

    def held(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the bigrams whose block is here."""
        block = self._block(hashes)
        return np.flatnonzero((block >= 0) & (block < len(self.starts) - 1))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each bigram held here: how many probes in a row the filter confirms."""
        block = self._block(hashes)
        keys, start, size = short_keys(hashes), self.starts[block], (np.diff(self.starts)[block] * 8).astype(np.uint64)
        found, left = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        while len(left):
            first = mix(keys[left] + np.uint64((int(found[left[0]]) + 1) * 0x632BE59BD9B4E019 % 2**64))
            step = (first >> np.uint64(32)) | np.uint64(1)
            for i in range(PROBES):
                bit = ((first + np.uint64(i) * step) % size[left]).astype(np.int64)
                there = (self.data[start[left] + (bit >> 3)] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                left, first, step = left[there], first[there], step[there]
            found[left] += 1
        return found


def short_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - 8 * KEY_BYTES)


def build_filter(chunks: DataFrame, blocks: int) -> DataFrame:
    """``block, data`` of the filter of all training bigrams, dealt into ``blocks`` by hash; empty blocks are missing."""
    sent = pa.schema([("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    made = pa.schema([("block", pa.int64()), ("data", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            hashes, counts = np.unique(chunk.bigrams()[chunk.training], return_counts=True)
            owner = (hashes % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            owner, keys, counts = owner[order], short_keys(hashes[order]).astype("<u8"), counts[order].astype("<u4")
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            found = [(int(owner[a]), keys[a:b].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes(), _pack(counts[a:b]))
                     for a, b in zip(cuts, [*cuts[1:], len(owner)])]
            yield from _table(sent, found).to_batches()

    def build(table: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        keys = np.zeros((len(packed), 8), np.uint8)
        keys[:, :KEY_BYTES] = packed
        counts = np.concatenate([_unpack(x, "<u4") for x in table["counts"].to_pylist()])
        known, at = np.unique(keys.view("<u8").reshape(-1), return_inverse=True)
        return _table(made, [(table["block"][0].as_py(), build_block(known, np.bincount(at, counts), BITS).tobytes())])

    return (chunks.mapInArrow(count, "block long, keys binary, counts binary").groupBy("block")
            .applyInArrow(build, "block long, data binary"))


def filter_groups(built: DataFrame, blocks: int, most_bytes: int) -> Iterator[Filter]:
    """The whole filter in runs of neighbouring blocks, each of at most ``most_bytes`` or one block."""
    sizes = np.ones(blocks, np.int64)
    known = built.select("block", F.length("data").alias("size")).toArrow()
    sizes[known["block"].to_numpy()] = known["size"].to_numpy()
    start = 0
    while start < blocks:
        end = start + max(int(np.searchsorted(np.cumsum(sizes[start:]), most_bytes, "right")), 1)
        rows = built.where(F.col("block").between(start, end - 1)).toArrow()
        data = dict(zip(rows["block"].to_pylist(), rows["data"].to_pylist()))
        yield Filter([data.get(block, b"\0") for block in range(start, end)], start, blocks)
        start = end


def score_texts(docs: DataFrame, most_bytes: int = 2**28) -> DataFrame:
    """Log10 probabilities of whole texts, learnt from the rows with ``training``.

    Reads ``doc_id, text, training`` (not null). Returns ``doc_id, training, n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens, base_score`` (words alone) and ``score``
    (the bigram model). Null and empty texts consist of their end. The filter takes up to a byte for
    each training token. A worker holds at most ``most_bytes`` of it at a time; a larger filter takes
    more passes over the documents, with the same scores.
    """
    chunks = materialize(chunk_documents(docs), "text-chunks")
    parts = max(chunks.count(), 16)
    counts = materialize(word_counts(chunks, parts), "word-counts")
    whole = counts.groupBy("part").agg(F.first("distinct").alias("distinct"), F.first("tokens").alias("tokens"))
    distinct, tokens = (int(n or 0) for n in whole.agg(F.sum("distinct"), F.sum("tokens")).first())
    blocks = tokens // BLOCK_KEYS + 1
    built = materialize(build_filter(chunks, blocks), "bigram-filter")
    answers = counts.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    counted = chunks.join(answers, "chunk")
    result = pa.schema([("chunk", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def scored(known: Broadcast) -> DataFrame:
        """Sums over those tokens of each document whose bigrams the filter group holds."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                chunk, n = Chunk(row), len(row["doc_ids"])
                hashes = chunk.bigrams()
                at = known.value.held(hashes)
                count = np.concatenate([_unpack(x["counts"], "<u8") for x in row["answers"]]).astype(float)
                chance = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
                words, level, history = chunk.words[at], known.value.levels(hashes[at]), count[chunk.before[at]]
                pairs = np.minimum(np.where(level > 0, 1.5 * 2.0 ** (level - 1) - 0.5, 0), history)
                score = np.log10((pairs + SMOOTHING * chance[words]) / (history + SMOOTHING))
                doc = np.repeat(np.arange(n), chunk.lengths)[at]
                seen, base, total = (np.bincount(doc, x, n) for x in ((count > 0)[words], np.log10(chance)[words], score))
                columns = (np.full(n, row["chunk"]), np.arange(n), row["doc_ids"], row["training"], chunk.lengths, seen.astype(np.int64), base, total)
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, result, strict=True)], schema=result)

        return counted.mapInArrow(run, "chunk long, place long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")

    context, passes = docs.sparkSession.sparkContext, []
    for group in filter_groups(built, blocks, most_bytes):
        known = context.broadcast(group)
        if len(group.starts) - 1 == blocks:
            sums = scored(known)
            break
        if not passes:
            counted = materialize(counted, "counted-chunks")
        passes.append(materialize(scored(known), "partial-scores"))
        known.destroy()
    else:
        sums = reduce(DataFrame.unionByName, passes).groupBy("chunk", "place").agg(
            *[F.max(c).alias(c) for c in ("doc_id", "training", "n_tokens")], *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
    return sums.select("doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
