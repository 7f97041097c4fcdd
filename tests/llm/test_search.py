"""Hard negatives, ranked search and toxicity against brute force and held-out labels, on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rillet.llm import lexical_search, toxicity
from rillet.llm.hard_negatives import _meet, hard_negatives, multiply, tiles
from rillet.session import materialize

VECTORS = "vec_id long, embedding array<double>, label int, rank string"


def test_products_of_odd_sizes_are_exact():
    draw = np.random.default_rng(3)
    for rows, inner, columns in [(1, 1, 1), (0, 5, 7), (33, 17, 65), (130, 64, 99)]:
        a, b = draw.integers(-2**40, 2**40, (rows, inner)), draw.integers(-2**15, 2**15, (inner, columns))
        assert (multiply(a, b) == a @ b).all()


def brute_negatives(rows: list[tuple]) -> set[tuple]:
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}

    def score(a, b):
        return sum(x * y for x, y in zip(whole[a][1], whole[b][1]))

    found = set()
    for a in whole:
        if a % 5:
            continue
        order = sorted((i for i in whole if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            far = [i for i in order if whole[i][0] != whole[a][0] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            found |= {(a, p, k, n, score(a, p), score(a, n)) for k, n in enumerate(far[:10], 1)}
    return found


def test_hard_negatives_match_brute_force(spark):
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)], draw.randrange(4), "x") for i in range(200)]
    rows += [(200 + i, rows[7][1], i % 3, "x") for i in range(60)]  # one vector many times: ties
    rows += [(300, None, 1, "x"), (305, [1.0, None], 1, "x"), (310, [float("nan")], 1, "x"), (315, [float("inf")], 1, "x"),
             (320, [0.5], None, None), (None, [0.5], 1, "x"), (325, [0.9, 0.1], 2, "x"), (330, [], 2, "x"), rows[0], rows[5]]
    found = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(4), "vec_id % 5 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows)
    assert hard_negatives(spark.createDataFrame([], VECTORS), "vec_id % 5 = 0").count() == 0


def test_vectors_do_not_pass_through_the_driver(spark):
    rows = materialize(spark.range(300).selectExpr("id", "cast(id % 3 as int) AS label", "array(id, 1L) AS vector"), "rows")
    found = _meet(tiles(rows.where("id % 10 = 0"), 8), tiles(rows, 8), 4, True)
    assert found.count() > 0
    pairs = found.select("tile", "vectors", "other_vectors")
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


def brute_search(docs: list[tuple], items: dict) -> set[tuple]:
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    held = [(i, t) for i, t in ((i, terms(text)) for i, text, _ in docs if i is not None) if t]
    n_docs, n_words = len(held), sum(t.total() for _, t in held)
    df = Counter(x for _, t in held for x in t)
    found = set()
    for item, text in items.items():
        scores = []
        for i, t in held:
            m = 25 + 75 * t.total() * n_docs // n_words
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 8 * m))
                                for x, n in terms(text).items() if x in t), i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:10], 1)}
    return found


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)  # several groups of queries
    draw = random.Random(9)
    words = ["the", "Of", "und", "Straße", "naïve", "x2", "日本"] + ["".join(draw.choices("abcde", k=4)) for _ in range(150)]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words[:7] * 4 + words, k=draw.randint(1, 60))), "x") for i in range(700)]
    docs += [(1000 + i, docs[3][1], "x") for i in range(15)] + [(1100, None, "x"), (1101, "", None), (1102, "?!", "x"), (None, "the", "x"), (1103, "the " * 4000, "x")]
    items = {i: " ".join(draw.choices(words, k=draw.randint(1, 12))) for i in range(25)} | {100: docs[3][1], 101: "", 102: "unseen"}
    rows = [*items.items(), (100, items[100]), (103, None), (None, "the")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
                                  spark.createDataFrame(rows, "item_id long, text string"))
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_search(docs, items | {None: "the"})


def test_search_without_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def remarks(spark):
    """Invented remarks; a made-up insult marks the toxic ones, in several endings."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abdeimnorst", k=draw.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(5, 60))
        if i % 6 == 0:
            text += ["zwobbel" + draw.choice(["", "s", "ig", "kopf"]), draw.choice(["grumpf", "GRUMPF!"])]
            draw.shuffle(text)
        rows.append((i, " ".join(text), int(i % 6 == 0), "x"))
    rows += [(600, None, 0, "x"), (601, "", 0, "x"), (602, "zwobbel " * 5000, 1, None), (603, rows[0][1], None, "x"), (604, rows[0][1], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")


def test_toxicity_of_unseen_remarks(remarks):
    index = toxicity.train(remarks.where("doc_id % 3 != 1"), remarks.where("doc_id % 3 != 1"))
    assert {"zwob*", "grumpf"} <= set(index.terms)
    for row in toxicity.score_toxicity(remarks, index).collect():
        assert 0 <= row.toxicity <= 1
        assert (row.toxicity > 0.7) == ("zwobbel" in (row.text or "")), row.doc_id
        assert bool(row.toxic_like) == ("zwobbel" in (row.text or ""))


def test_nearest_examples_are_exact(remarks):
    index = toxicity.train(remarks, remarks)
    texts = {row.doc_id: row.text for row in remarks.collect()}

    def vector(text):
        terms, weights = index.vector(toxicity.term_counts(text, index.terms, index.starts))
        whole = np.zeros(len(index.terms))
        whole[terms] = weights
        return whole

    examples = np.array([vector(texts[i]) for i in index.ids])
    for text in list(texts.values())[:200:6]:
        near = index.nearest(toxicity.term_counts(text, index.terms, index.starts))[1]
        cosines = np.sort(examples @ vector(text))[::-1]
        assert np.allclose(near, cosines[cosines > 0][:toxicity.NEAREST])


def test_toxicity_without_examples(remarks):
    assert toxicity.train(remarks, remarks.where("toxic = 0")) is None
    assert toxicity.train(remarks.limit(0), remarks) is None
    assert {row.toxicity for row in toxicity.score_toxicity(remarks, None).collect()} == {0.5}
