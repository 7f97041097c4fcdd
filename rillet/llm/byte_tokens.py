"""Byte-level BPE encoding and decoding with a local rank file, through the tiktoken library."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How the vocabulary's texts are split before merging; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern runs from a character that isn't white space into a space or line end.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
PART = 50_000


def load_encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, least: int = PART) -> Iterator[str]:
    """The text in parts of at least ``least`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > least and (found := _BOUNDARY.search(text, start + least)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each row's whole text; none for a null or empty text.

    Text that looks like a special token is ordinary text. ``ranks_path`` must exist on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            found = [np.array([i for part in parts(text.as_py() or "") for i in encoding.encode_ordinary(part)], np.int32)
                     for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found)) if found else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``bytes``, which need not be valid UTF-8 for a part of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            texts = pa.array([encoding.decode_bytes(ids.values.to_pylist()) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
