"""Token files: ids of documents in order, compressed by a range asymmetric numeral system.

A folder holds ``frequencies`` (the table that all blocks share), ``blocks`` and ``parts`` (how many
ids lie before each part of the blocks). A block holds whole documents and is read without any other.
It consists of segments with interleaved states of their own; the states and the place in the
stream where each segment begins are checkpoints from which all segments are decoded side by side,
and a checksum covers the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tokens import shared_encoder
from rillet.session import materialize

SCALE = 20  # frequencies add up to 2 ** SCALE
LOW = np.uint64(2**31)  # states stay between LOW and 2 ** 63, and move 32 bits at a time
SEGMENTS, LANES = 64, 32
BLOCK_IDS = 2**19
TEXTS = 256
_32, _SCALE = np.uint64(32), np.uint64(SCALE)
BLOCK_COLUMNS = ("part long, first long, doc_ids array<long>, lengths array<long>, checksum long, "
                 "states binary, places array<long>, stream binary")


class Frequencies:
    """The share of each id in 2 ** SCALE, at least 1 for every id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        share = 1 + counts.astype(object) * (2**SCALE - len(ids)) // max(int(counts.sum()), 1)
        if len(ids):
            share[counts.argmax()] += 2**SCALE - share.sum()
        self.share = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.share[ids] = share.astype(np.uint64)
        self.before = np.cumsum(self.share, dtype=np.uint64) - self.share
        self.common = int(self.share.argmax())

    def owners(self) -> np.ndarray:
        """The id that owns each of the 2 ** SCALE places."""
        return np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States and stream places of the segments, and the stream of 32-bit words."""
    steps = -(-len(ids) // (SEGMENTS * LANES))
    padded = np.full(SEGMENTS * steps * LANES, table.common, np.int64)
    padded[:len(ids)] = ids
    padded = padded.reshape(SEGMENTS, steps, LANES)
    state = np.full((SEGMENTS, LANES), LOW)
    moved, words = np.zeros(padded.shape, bool), np.zeros(padded.shape, np.uint32)
    for step in range(steps - 1, -1, -1):
        share, before = table.share[padded[:, step]], table.before[padded[:, step]]
        move = state >= share << np.uint64(63 - SCALE)
        moved[:, step], words[:, step] = move, state.astype(np.uint32)
        state = np.where(move, state >> _32, state)
        turns, rest = np.divmod(state, share)
        state = (turns << _SCALE) + rest + before
    places = np.cumsum([0, *moved.sum(axis=(1, 2))])[:-1]
    return state, places, words[moved]


def decode_block(states: np.ndarray, places: np.ndarray, stream: np.ndarray, count: int, table: Frequencies,
                 owners: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block, all segments side by side."""
    steps = -(-count // (SEGMENTS * LANES))
    found = np.empty((steps, SEGMENTS * LANES), np.uint32)
    state, place = states.flatten(), places.copy()
    borders = np.arange(0, SEGMENTS * LANES + 1, LANES)
    for step in range(steps):
        slot = state & np.uint64(2**SCALE - 1)
        ids = found[step] = owners[slot]
        state = table.share[ids] * (state >> _SCALE) + slot - table.before[ids]
        low = np.flatnonzero(state < LOW)
        ends = np.searchsorted(low, borders)
        moved = np.diff(ends)
        state[low] = (state[low] << _32) | stream[np.arange(len(low)) + np.repeat(place - ends[:-1], moved)]
        place += moved
    return found.reshape(steps, SEGMENTS, LANES).swapaxes(0, 1).reshape(-1)[:count]


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, two bytes each) with ``end_id`` after each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [found.tobytes() + end for found in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, width: int) -> DataFrame:
    """How often each id occurs, counted within tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), f"<u{width}"), minlength=len(total))
            counts[:len(total)] += total
            total = counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _table(spark: SparkSession, path: str) -> Frequencies:
    """The shared table; it has a row for each id of the vocabulary at most."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    return Frequencies(rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, part_bytes: int = 2**24) -> None:
    """Write all documents' ids to the new folder ``path``, by ascending doc_id (nulls first).

    A null or empty text is ``end_id`` alone. Rows that repeat a doc_id follow one another.
    """
    spark, width = docs.sparkSession, shared_encoder(tokenizer_path).dtype.itemsize
    tokens = materialize(tokenise(docs, tokenizer_path, end_id), "token-ids")
    count_ids(tokens, width).write.parquet(f"{path}/frequencies")
    table = _table(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_encoder.cache_clear()  # the pieces remembered by this worker are of no more use
        part, first, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), f"<u{width}")
            states, places, stream = encode_block(ids, table)
            row = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(x) // width for x in texts],
                   "checksum": crc32(ids.astype("<u4").tobytes()), "states": states.astype("<u8").tobytes(),
                   "places": places.tolist(), "stream": stream.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids.as_py())
                held += len(texts[-1]) // width
                if held >= BLOCK_IDS:
                    yield block()
                    first, doc_ids, texts, held = first + held, [], [], 0
        if texts:
            yield block()

    size = tokens.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    ordered = tokens.repartitionByRange(size // part_bytes + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCK_COLUMNS).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before = [0, *accumulate(row.n for row in sizes)]
    spark.createDataFrame([(row.part, n) for row, n in zip(sizes, before)], "part long, before long").coalesce(1).write.parquet(f"{path}/parts")


BLOCK_SCHEMA = pa.schema([("part", pa.int64()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("lengths", pa.list_(pa.int64())), ("checksum", pa.int64()), ("states", pa.binary()),
                          ("places", pa.list_(pa.int64())), ("stream", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start`` (ids of all documents before it) and ``ids`` (four bytes each) per document.

    A block whose ids don't match their checksum raises an error.
    """
    table = _table(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = table.owners()
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):  # one block in memory at a time
                ids = decode_block(np.frombuffer(row["states"], "<u8").reshape(SEGMENTS, LANES), np.array(row["places"]),
                                   np.frombuffer(row["stream"], "<u4"), sum(row["lengths"]), table, owners).astype("<u4")
                if crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"damaged block at {row['part']}, {row['first']}")
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first"] + ends[:-1]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")
