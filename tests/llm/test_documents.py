"""Text operators against brute force and plain encodings, on small invented documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from rillet.llm import byte_tokens, language_model, licenses, near_duplicates, packing, quality, quality_rules, spots, token_files, tokens
from rillet.llm.words import shingle_set
from rillet.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, sketch string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented_texts() -> list[str | None]:
    """Made-up prose with copies, near copies and odd cases, the same on every run."""
    draw = random.Random(7)
    words = ["the", "of", "and", "a"] + ["".join(draw.choices("abdeimnorst", k=draw.randint(2, 8))) for _ in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(30, 200))) + "." for _ in range(40)]
    for text in list(texts[:12]):
        parts = text.split()
        for _ in range(draw.randint(1, 4)):
            changed = list(parts)
            for _ in range(draw.randint(0, 6)):
                changed[draw.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return [*texts, None, "", "  \n ", "one", "one", "two words", "Ünï \t\n\n  códé!!  x", "the " * 5000, "<|endoftext|> a", "a" * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    """Ids with gaps and an extra column whose name an operator uses itself."""
    rows = [(3 * i + 1, text, "en" if i % 3 else None, "web", "x") for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {row.doc_id: row.text for row in documents.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(documents, texts, none):
    sets = {i: shingle_set(text) for i, text in texts.items()}
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if a < b and shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.kept == (r.component_id == i) and r.n_shingles == len(sets[i]) for i, r in found.items())
    assert near_duplicates.near_duplicates(none).count() == 0


def test_sketch_estimates_and_merges():
    a, b = (np.arange(at, at + 3000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for at in (0, 600))
    left, right = near_duplicates.registers(a, 1024), near_duplicates.registers(b, 1024)
    guess = near_duplicates.estimate(left[None], right[None], np.array([3000.0]), np.array([3000.0]))[0]
    assert abs(guess - 2400 / 3600) < 0.06
    assert (near_duplicates.merge(left, right) == near_duplicates.registers(np.union1d(a, b), 1024)).all()


def test_buckets_larger_than_a_block(documents, monkeypatch):
    expected = sorted(near_duplicates.near_duplicates(documents).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(near_duplicates.near_duplicates(documents).collect()) == expected


def test_token_files_round_trip(spark, documents, texts, none):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    plain.encode_special_tokens = True
    path = new_run_dir(spark, "test-token-files") + "/files"
    token_files.write_token_files(documents, path, tokenizer("word_bpe_49k.json"), end_id=1)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert found[doc_id] == (start, ids)
        start += len(ids)
    token_files.write_token_files(none, path + "-none", tokenizer("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_in_a_text_are_plain_text(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    encoder = tokens.PieceEncoder(tokenizer(name))
    # Made-up texts that spell special tokens, whole and in part.
    texts = ["a <|endoftext|> b", "<|startoftext|>", "<|endoftext", "|> x", "", None, *(f"word{i} ." for i in range(500))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_byte_tokens_round_trip(documents, texts, none):
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoding = byte_tokens.load_encoding(ranks)
    for row in byte_tokens.decode_ids(byte_tokens.encode_texts(documents, ranks), ranks).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.bytes).decode() == (texts[row.doc_id] or "")
    assert byte_tokens.encode_texts(none, ranks).count() == 0


def test_long_texts_are_cut_where_tokens_start():
    encoding = byte_tokens.load_encoding(tokenizer("byte_bpe_multi_50k.tiktoken"))
    text = "It's  a  test\n\n  of 12 cuts !! \n" * 20
    parts = list(byte_tokens.parts(text, 5))
    assert len(parts) > 50 and "".join(parts) == text
    assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_packing_keeps_every_id_once(documents, texts, none):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    rows = packing.pack_documents(documents, tokenizer("byte_bpe_50k.json"), length=128, windows=4).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u2").tolist()))
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 2))
    assert {i: [x for _, ids in sorted(found) for x in ids] for i, found in pieces.items()} == {
        i: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for i, text in texts.items()}
    for found in sequences.values():
        found.sort()
        assert [at for at, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
    assert sorted(sum(n for _, n in found) for found in sequences.values())[1:] == [128] * (len(sequences) - 1)
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0


def test_statistics_and_outliers(spark, none):
    draw = random.Random(3)
    plain = [" ".join("".join(draw.choices("adeinorst", k=draw.randint(2, 9))) for _ in range(60)) for _ in range(150)]
    odd = ["a|b#$ " * 10 + plain[0], "same line\nsame line\n" + plain[1], "x y z", None, " ".join(plain[2].split()[:12]) + " " + plain[2], "go " * 50]
    rows = [(i, text, "en", None, "") for i, text in enumerate([*plain, *odd])]
    found = {r.doc_id: r for r in quality_rules.quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(found[i].kept for i in range(150)) == 150
    symbols, lines, short, null, repeated, one_word = (found[150 + i] for i in range(6))
    assert symbols.n_symbols == 30 and not symbols.kept and not symbols.base_failed
    assert lines.n_dup_lines == 1 and lines.kept
    assert short.base_failed and (short.n_words, short.word_chars) == (3, 3) and null.base_failed and null.n_words == 0
    assert repeated.n_repeat_words == 24 and repeated.base_failed and one_word.n_repeat_words == 50
    assert quality_rules.quality_rules(none).count() == 0


def test_quality_learns_from_positives_and_unlabelled(spark, none):
    draw = random.Random(5)
    good = [" ".join("".join(draw.choices("adeinorst", k=5)) for _ in range(40)) + "." for _ in range(300)]
    texts = [text if i % 3 else text.upper().replace(" ", "!! ") for i, text in enumerate(good)]
    docs = spark.createDataFrame([(i, text, "en", "web", "") for i, text in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train(docs, labels)).collect()
    unseen = [row for row in scored if row.doc_id % 2]
    assert sum((row.quality_score >= 0.3) == (row.doc_id % 3 > 0) for row in unseen) >= 0.97 * len(unseen)
    assert quality.train(docs, labels.where("false")) is None
    assert {row.quality_score for row in quality.score_quality(docs, None).collect()} == {0.5}
    assert quality.score_quality(none, None).count() == 0


def test_likelihood_counts_words_exactly(documents, texts, none):
    rows = language_model.score_texts(documents.selectExpr("doc_id", "text", "doc_id % 2 = 1 AS training")).collect()
    words = {i: [*(text or "").encode().lower().split(), None] for i, text in texts.items()}
    seen = [word for i, found in words.items() if i % 2 for word in found]
    count = {word: seen.count(word) for word in set(seen)}
    for row in rows:
        base = sum(np.log10((count.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(count) + 1))) for w in words[row.doc_id])
        assert row.base_score == pytest.approx(base) and row.train_tokens == len(seen)
        assert (row.n_tokens, row.n_known) == (len(words[row.doc_id]), sum(w in count for w in words[row.doc_id]))
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "true AS training")).count() == 0


def test_scores_do_not_depend_on_the_size_of_filter_groups(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_KEYS", 2_000)
    docs = documents.selectExpr("doc_id", "text", "doc_id % 2 = 1 AS training")
    whole, parts = ({r.doc_id: r for r in language_model.score_texts(docs, size).collect()} for size in (2**28, 3_000))
    assert whole.keys() == parts.keys()
    for doc_id, row in whole.items():
        assert parts[doc_id][:5] == row[:5] and parts[doc_id][5:] == pytest.approx(row[5:])


def test_filter_never_underrates_a_count():
    hashes = np.random.default_rng(1).integers(0, 2**63, 20_000, np.uint64)
    counts = np.arange(len(hashes)) % 9 + 1
    known = language_model.Filter([language_model.build_block(language_model.short_keys(hashes), counts, 8).tobytes()])
    level = known.levels(hashes)
    assert (level >= language_model.levels(counts)).all() and (level == language_model.levels(counts)).mean() > 0.9
    assert (known.levels(hashes + np.uint64(2**63)) > 0).mean() < 0.1


def test_fingerprints_follow_the_next_document(documents, texts, none):
    order = sorted(texts)
    rows = {r.doc_id: r for r in spots.compare_with_next(documents).collect()}
    for i, doc_id in enumerate(order):
        text, after = (texts[order[j % len(order)]] or "" for j in (i, i + 1))
        half = len(text) // 2
        assert rows[doc_id].edited == text[:len(text) - half] + after[:half]
        a, b = set(rows[doc_id].found), set(rows[order[(i + 1) % len(order)]].found)
        assert rows[doc_id].near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert spots.compare_with_next(none).count() == 0


def test_fingerprints_cover_texts_without_common_words(spark):
    start = "kolme suurta taloa "
    texts = [start + " ".join(f"{name}{i}" for i in range(50)) for name in ("sana", "muu")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(len(r.found) > 5 and r.near_next < 0.2 for r in spots.compare_with_next(rows).collect())


def test_ranges_join_up(documents, monkeypatch):
    expected = sorted(map(str, spots.compare_with_next(documents).collect()))
    monkeypatch.setattr(spots, "DOCS_PER_RANGE", 7)
    assert sorted(map(str, spots.compare_with_next(documents).collect())) == expected


def test_license_notices(spark, documents, none):
    notes = [(1000, "Some words first.\nReleased under the MIT License.", "en", "web", ""), (1001, "Licensed under CC BY-NC 4.0.", "en", "web", "")]
    found = licenses.find_licenses(documents.unionByName(spark.createDataFrame(notes, SCHEMA))).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1000, 1, "MIT"), (1001, 0, "CC BY-NC")]
    assert licenses.find_licenses(none).count() == 0


def test_wrapped_license_notices(spark, documents):
    """The usual headers of source files, wrapped and behind comment marks, and made-up text about licences."""
    headers = {
        "MIT": "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation "
               'files (the "Software"), to deal\n * in the Software without restriction, including without limitation the rights\n * to use, copy, modify, '
               "merge, publish, distribute, sublicense, and/or sell\n * copies of the Software, and to permit persons to whom the Software is\n"
               " * furnished to do so, subject to the following conditions:\n */",
        "GPL": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
               "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "BSD": "// Redistribution and use in source and binary forms, with or without\n// modification, are permitted provided that the following conditions are met:\n",
        "Apache": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
    }
    plain = ["She got her driving licence last year.", "no licence\n" * 3]
    rows = [(1000 + i, text, "en", "web", "") for i, text in enumerate([*headers.values(), *plain])]
    found = licenses.find_licenses(documents.unionByName(spark.createDataFrame(rows, SCHEMA))).where("family != 'unknown'")
    assert sorted((r.doc_id, r.family) for r in found.collect()) == [(1000 + i, family) for i, family in enumerate(headers)]


def test_checksums_guard_blocks():
    ids = np.random.default_rng(2).zipf(1.5, 70_000) % 1000
    table = token_files.Frequencies(*np.unique(ids, return_counts=True))
    states, places, stream = token_files.encode_block(ids, table)
    decoded = token_files.decode_block(states, places, stream, len(ids), table, table.owners())
    assert zlib.crc32(decoded.astype("<u4").tobytes()) == zlib.crc32(ids.astype("<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_letter_before_punctuation(name):
    encoder = tokens.PieceEncoder(tokenizer(name))
    texts = [f"x{chr(c)}. 3{chr(c)}, {chr(c)}!a {chr(c)}\n{chr(c)}?" for c in range(33, 0x3000) if chr(c).isprintable()]
    for at in range(0, len(texts), 500):
        part = texts[at:at + 500]
        whole = encoder.tokenizer.encode_batch_fast(part, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder.encode(part)] == [found.ids for found in whole]


def test_spellings_of_a_word_are_learnt_once():
    encoder = tokens.PieceEncoder(tokenizer("word_bpe_49k.json"))
    text = "Été words, Words\tété. WORDS\n\nwords!"
    assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(piece.decode() for piece in encoder.known) == ["!", ",", ".", "words", "Été", "été"]


def test_accents_after_capitals():
    encoder = tokens.PieceEncoder(tokenizer("word_bpe_49k.json"))
    # Made-up texts: a small j and this accent are one character, a capital J and the accent are two.
    texts = ["J̌A ǰa", "T̈, ẗ", "ΟΔΟΣ ΟΔΟΣ, οδος", "İ.Ö. É À\x1cB"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
