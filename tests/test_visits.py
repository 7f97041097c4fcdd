"""Purchase steps and related items of made-up visits, with answers worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rillet.operators import weblogs

START = datetime.datetime(2024, 3, 4, 23, 50)


def visit(client: str, *steps: tuple[float, str]) -> list[tuple]:
    """Requests of one client, each some minutes after the start."""
    return [(client, START + datetime.timedelta(minutes=m), request) for m, request in steps]


V, C, P = "/product/7", "/add_to_cart/7", "/checkout"
FUNNEL = {
    "none": ([(0, "/"), (1, "/products"), (2, "/Product/7")], (False, False, False)),
    "all, one second": ([(0, P), (0, C), (0, V)], (True, True, True)),
    "cart first": ([(0, C), (0.5, V), (1, P)], (True, False, False)),
    "paid before the cart that counts": ([(0, C), (0.2, V), (0.4, P), (0.6, C)], (True, True, False)),
    "paid again later": ([(0, V), (0.1, C), (0.05, P), (29, P + "?step=2")], (True, True, True)),
    "cart in a later minute, paid before it there": ([(0, V), (5.1, P), (5.2, C)], (True, True, False)),
    "cart in a later minute, paid after it there": ([(0, V), (5.1, C), (5.2, P), (5, P)], (True, True, True)),
    "not the checkout itself": ([(0, V), (1, C), (2, P + "/")], (True, True, False)),
    "exactly half an hour": ([(0, V), (30, C), (60, P)], (True, True, True)),
}


@pytest.mark.parametrize("name", FUNNEL)
def test_purchase_steps(spark, name):
    steps, expected = FUNNEL[name]
    rows = spark.createDataFrame(visit("a", *steps), "clientip string, event_time timestamp, request string")
    assert [(r.viewed, r.carted, r.paid) for r in weblogs.purchase_steps(rows).collect()] == [expected]


def test_a_pause_ends_the_purchase(spark):
    rows = spark.createDataFrame(visit("a", (0, V), (1, C), (31.1, P)), "clientip string, event_time timestamp, request string")
    assert sorted((r.viewed, r.carted, r.paid) for r in weblogs.purchase_steps(rows).collect()) == [(False, False, False), (True, True, False)]


def test_related_items_with_large_groups(spark):
    sets = {"a": range(40), "b": [1, 2, 3], "c": [2, 3], "d": [5], "e": [3, 1]}
    rows = spark.createDataFrame([(g, str(i)) for g, items in sets.items() for i in items], "g string, item string")
    found = {}
    for r in weblogs.related_items(rows, ["g"], k=3, block=4).collect():
        found.setdefault(r["item"], []).append((r["rank"], r["related_item"], r["groups"]))
    assert len(found) == 40
    assert sorted(found["3"]) == [(1, "1", 3), (2, "2", 3), (3, "0", 1)]
    assert sorted(found["5"]) == [(1, "0", 1), (2, "1", 1), (3, "10", 1)]


def test_items_of_crawled_visits_are_left_out(spark):
    rows = spark.createDataFrame(visit("a", (0, "x"), (1, "x"), (2, "y"), (40, "bot"), (41, "z")) + visit("b", (0, "z"), (1, None)),
                                 "clientip string, event_time timestamp, request string")
    seen = weblogs.session_items(rows, F.col("request"), F.col("request") == "bot")
    assert sorted((r.clientip, r["item"]) for r in seen.collect()) == [("a", "x"), ("a", "y"), ("b", "z")]


def test_subtotals_match_brute_force(spark):
    """Visits over midnight, with several devices, by clients that come again on the same day, and repeated rows."""
    import itertools
    import random

    draw = random.Random(5)
    rows, at = [], START
    for _ in range(1500):
        at += datetime.timedelta(seconds=draw.choice([0, 1, 30, 300, 900, 1800, 1801, 5000]))
        client = draw.choice("abcd")
        rows += [(client, at, draw.choice(["Desktop", "Mobile", "Other"]), {"a": "France", "b": "France"}.get(client, "ALIEN"))] * draw.choice([1, 1, 2])
    rows.append((None, START, "Other", "ALIEN"))
    df = spark.createDataFrame(rows, "clientip string, event_time timestamp, device string, country string")
    parts = weblogs.visit_parts(df, {"day": F.to_date("event_time"), "device": F.col("device"), "country": F.col("country")}, F.lit(False), {"requests": F.lit(1)})
    found = {(r.day, r.device, r.country): (r.requests, r.visitors, r.visits)
             for r in weblogs.visit_subtotals(parts, "day", "device", "country", ["requests"]).collect()}

    expected: dict = {}
    for client in "abcd":
        visit, last = 0, None
        for _, t, *columns in sorted(r for r in rows if r[0] == client):
            visit += last is not None and (t - last).total_seconds() > 1800
            last = t
            for shown in itertools.product([True, False], repeat=3):
                group = tuple(c if s else None for c, s in zip([t.date(), *columns], shown, strict=True))
                expected.setdefault(group, []).append((client, visit))
    assert found == {g: (len(seen), len({c for c, _ in seen}), len(set(seen))) for g, seen in expected.items()}
    assert weblogs.visit_subtotals(parts.where("false"), "day", "device", "country", ["requests"]).count() == 0


def test_search_terms(spark):
    terms = {"/search?q=Red++Shoes+": "red shoes", "/search?a=1&q=caf%C3%A9&q=x": "café", "/search?q=": "", "/search?q=100%": "100%", "/search?q=%FF+b": "%ff b",
             "/search?q=a%2Bb": "a+b", "/search?q=a%EF%BF%BD": "a�", "/search": None, "/search?p=1": None, "/search/?q=a": None, "/Search?q=a": None, "/search?q=a?b": "a?b"}
    found = spark.createDataFrame([(r,) for r in terms], "request string").select("request", weblogs.search_term().alias("t")).collect()
    assert {r.request: r.t for r in found} == terms


def brute_outcomes(rows: list[tuple], term) -> dict:
    found: dict = {}
    for client in {r[0] for r in rows}:
        current, last = None, None
        for _, t, request, _, _ in sorted((r for r in rows if r[0] == client), key=lambda r: (r[1], r[3], r[4])):
            if last is not None and (t - last).total_seconds() > 1800:
                current = None
            last = t
            if (word := term(request)) is not None:
                current = [word, False, False]
                found.setdefault(word, []).append(current)
            elif current:
                current[1] |= request.startswith("/product/")
                current[2] |= request.startswith("/add_to_cart/")
    return {w: (len(s), sum(x[1] for x in s), sum(x[2] for x in s)) for w, s in found.items() if w}


def test_search_outcomes_match_brute_force(spark):
    import random

    draw = random.Random(3)
    pages = ["/", "/product/1", "/add_to_cart/1", "/search?q=a", "/search?q=b", "/search?q=c", "/search?q=", "/x", "/x", "/x"]
    rows, at = [], START
    for i in range(3000):
        at += datetime.timedelta(seconds=draw.choice([0, 0, 1, 20, 70, 400, 1800, 1801]))
        rows.append((f"c{draw.randrange(2)}", at, draw.choice(pages), "f", draw.randrange(10**6)))
    df = spark.createDataFrame(rows, "clientip string, event_time timestamp, request string, file_name string, line_no long")
    got = {r.term: (r.searches, r.viewed, r.carted) for r in weblogs.search_outcomes(df, weblogs.search_term()).collect()}
    assert got == brute_outcomes(rows, lambda r: r.partition("?q=")[2] if r.startswith("/search?q=") else None)
