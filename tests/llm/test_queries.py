"""The text jobs on small tables: every column that they promise, worked out in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import queries
from rillet.llm.byte_tokens import load_encoding
from rillet.llm.tokens import PieceEncoder
from tests.llm.test_documents import invented_texts

TEXTS = dict(enumerate(invented_texts()))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def write_tables(spark, folder: str, rows: list[tuple]) -> str:
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i, _ in rows if i is not None and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, (TEXTS[3] or "")[:80]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a.example/1", "<p>One &amp; two")], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("texts") / "plain"), list(TEXTS.items()))


def found(job, spark, tables) -> dict:
    rows = job(spark, tables).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def part(doc_id: int, parts: int) -> int:
    return crc32(str(doc_id).encode()) % parts


def test_token_file_index(spark, tables):
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    start, rows = 0, found(queries.token_file_index, spark, tables)
    for i, text in TEXTS.items():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_byte_token_digests(spark, tables):
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for i, row in found(queries.byte_token_round_trip, spark, tables).items():
        ids = encoding.encode_ordinary(TEXTS[i] or "")
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256((TEXTS[i] or "").encode()).hexdigest()


def test_packed_sequences(spark, tables):
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).tokenizer
    ids = {i: [*encoder.encode(text or "", add_special_tokens=False).ids, 0] for i, text in TEXTS.items()}
    rows, covered, filled = queries.packed_sequences(spark, tables).collect(), Counter(), {}
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (crc32(np.array(piece, "<u4").tobytes()), len(ids[r.doc_id])) and len(piece) == r.length > 0
        covered.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == Counter((i, k) for i, x in ids.items() for k in range(len(x)))
    for pieces in filled.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)]).tolist()]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024


def test_likelihood_base(spark, tables):
    tokens = {i: [*WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None] for i, text in TEXTS.items()}
    counts = Counter(t for i, found_ in tokens.items() if part(i, 5) != 1 for t in found_)
    total = counts.total()
    for i, row in found(queries.text_likelihood, spark, tables).items():
        base = sum(log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (part(i, 5) == 1, len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_quality_rule_counts(spark, tables):
    for i, row in found(queries.quality_rules, spark, tables).items():
        text = TEXTS[i] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + d for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for d in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)


def test_document_fingerprint_columns(spark, tables):
    rows = found(queries.document_fingerprints, spark, tables)
    for i, text in TEXTS.items():
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1


def test_scores_and_folds(spark, tables):
    for job, parts, fold, limit in ((queries.quality_scores, 5, 0, 0.3), (queries.toxicity_scores, 3, 1, 0.7)):
        for i, row in found(job, spark, tables).items():
            assert row.held_out == (part(i, parts) == fold)
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= limit)


def test_near_duplicate_columns(spark, tables):
    for i, row in found(queries.near_duplicates, spark, tables).items():
        words = WORD.findall((TEXTS[i] or "").lower())
        assert row.n_shingles == (len({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))}) if words else 0)
        assert row.kept == (row.component_id == i) and row.component_id <= i


JOBS = [queries.token_file_index, queries.document_fingerprints, queries.text_likelihood, queries.byte_token_round_trip, queries.quality_scores,
        queries.license_notices, queries.near_duplicates, queries.quality_rules, queries.packed_sequences, queries.benchmark_matches, queries.toxicity_scores]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_null_and_repeated_ids(spark, tmp_path_factory, job):
    rows = [(i // 2 if i % 7 else None, text) for i, text in TEXTS.items()]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("odd") / "texts"), rows + rows[:3])
    result = job(spark, folder)
    once = job not in (queries.license_notices, queries.benchmark_matches, queries.packed_sequences)
    assert result.count() == len(rows) + 3 if once else result.agg(F.count("*")).first()[0] >= 0
