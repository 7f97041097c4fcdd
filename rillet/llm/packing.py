"""Packing token ids into fixed-length training sequences with a bounded number of open windows.

Each partition keeps a fixed number of partly filled windows. A document's full windows leave at
once; its remainder goes where it fits best. When it fits nowhere, the fullest window is topped up
with the head of the remainder and leaves. What is open at the end of a partition is merged into
full windows and one rest, and the rests of many partitions are packed again in the same way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import shared_encoder
from rillet.session import materialize

COLUMNS = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary, unfinished boolean"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                    ("unfinished", pa.bool_())])
# Texts of one encoding call, and rests that one task packs again.
TEXTS = 256
RESTS = 4096


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:]))


class Packer:
    """Open windows of one partition; finished ones are handed out as lists of pieces."""

    def __init__(self, length: int, windows: int):
        self.length, self.windows = length, windows
        self.open: dict[int, list[Piece]] = {}
        self.room: list[tuple[int, int]] = []  # free places and window number, sorted
        self.opened = 0

    def _put(self, at: int | None, piece: Piece) -> Iterator[list[Piece]]:
        if at is None:
            self.opened += 1
            free, window = self.length, self.opened
            self.open[window] = []
        else:
            free, window = self.room.pop(at)
        self.open[window].append(piece)
        if free == len(piece.ids):
            yield self.open.pop(window)
        else:
            insort(self.room, (free - len(piece.ids), window))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        while len(piece.ids):
            at = bisect_left(self.room, (len(piece.ids), 0))
            if at < len(self.room) or len(self.open) < self.windows:
                yield from self._put(at if at < len(self.room) else None, piece)
                return
            head, piece = piece.cut(self.room[0][0])
            yield from self._put(0, head)

    def close(self) -> Iterator[list[Piece]]:
        """Every piece still held, in full windows but for the last."""
        window, free = [], self.length
        for piece in (piece for _, at in self.room for piece in self.open[at]):
            while len(piece.ids) >= free:
                head, piece = piece.cut(free)
                yield [*window, head]
                window, free = [], self.length
            if len(piece.ids):
                window.append(piece)
                free -= len(piece.ids)
        if window:
            yield window


def _rows(windows: Iterator[list[Piece]], length: int, first: int) -> Iterator[pa.RecordBatch]:
    """Windows as rows numbered from ``first``; one that isn't full is marked unfinished."""
    rows: list[tuple] = []
    for sequence, window in enumerate(windows, first):
        offset, fill = 0, sum(len(piece.ids) for piece in window)
        for piece in window:
            rows.append((piece.doc_id, piece.start, piece.doc_tokens, sequence, offset, piece.ids.tobytes(), fill < length))
            offset += len(piece.ids)
        if len(rows) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
                   windows: int = 64) -> DataFrame:
    """Sequences of at most ``length`` ids: a row for each piece of a document in one of them.

    Reads ``doc_id`` and ``text``; ``end_id`` follows each document, so an empty or null text is
    that id alone. Returns ``doc_id, start`` (in the document), ``doc_tokens, sequence_id, offset``
    (in the sequence) and ``ids`` (little-endian, two bytes each for vocabularies up to 65,536).
    Rows repeating a doc_id are documents of their own. Only one sequence in ``RESTS`` partitions
    is not full. ``tokenizer_path`` must exist on every worker.
    """
    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = shared_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    yield Piece(doc_id, 0, np.concatenate([ids, end]), len(ids) + 1)

    def packed(pieces: Iterator[Piece]) -> Iterator[list[Piece]]:
        packer = Packer(length, windows)
        for piece in pieces:
            yield from packer.add(piece)
        yield from packer.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(packed(tokenised(batches)), length, TaskContext.get().partitionId() << 32)

    def pack_rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint8).reshape(-1, row["width"]),
                        row["doc_tokens"]) for batch in batches for row in batch.to_pylist())
        yield from _rows(packed(pieces), length, (2**30 + TaskContext.get().partitionId()) << 32)

    sequences = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, COLUMNS), "packed")
    rests = sequences.where("unfinished")
    found = rests.agg(F.countDistinct("sequence_id").alias("n"), F.max("sequence_id")).first()
    width = shared_encoder(tokenizer_path).dtype.itemsize
    again = (rests.withColumn("width", F.lit(width)).repartition(-(-found.n // RESTS) or 1, F.col("sequence_id"))
             .mapInArrow(pack_rests, COLUMNS))
    return sequences.where("NOT unfinished").unionByName(again).drop("unfinished")
