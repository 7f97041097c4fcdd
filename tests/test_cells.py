"""The wide-column change table: apply, versions, deletes, scans and numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators import cells
from rillet.operators.numbering import global_row_number

# Invented for these tests: changes to a catalogue of books, one of them repeated.
SEQUENCE = [
    ("12", "cf1", "title", 1, "put", "Blue"), ("5", "cf2", "tag:de", 2, "put", "neu"), ("12", "cf1", "title", 3, "put", "Green"),
    ("12", "cf1", "pages", 4, "put", "310"), ("5", "cf1", "title", 5, "put", ""), ("5", "cf1", "pages", 6, "delete", None),
    ("12", "cf1", "title", 3, "put", "Green"), ("5", "cf2", "tag:de", 7, "delete", None), ("5", "cf2", "tag:de", 8, "put", "alt"),
    ("40", "cf1", "pages", 9, "put", "88"), ("40", "cf1", "pages", 10, "delete", None), ("40", "cf2", "tag:fr", 11, "put", "vu"),
]
SCHEMA = "row_key string, family string, qualifier string, seq long, op string, value string"


def _changes(spark):
    return spark.createDataFrame(SEQUENCE, SCHEMA)


def test_apply_changes(spark):
    got = {(r.row_key, r.qualifier): r.value for r in cells.current_cells(_changes(spark)).collect()}
    assert got == {("12", "title"): "Green", ("12", "pages"): "310", ("5", "title"): "", ("5", "tag:de"): "alt", ("40", "tag:fr"): "vu"}


def test_versions_after_delete(spark):
    got = {(r.row_key, r.qualifier, r.version): r.value for r in cells.cell_versions(_changes(spark), 3).collect()}
    assert (got[("12", "title", 1)], got[("12", "title", 2)]) == ("Green", "Blue") and ("12", "title", 3) not in got
    assert got[("5", "tag:de", 1)] == "alt" and ("5", "tag:de", 2) not in got
    assert ("40", "pages", 1) not in got


def test_as_of_and_rows_view(spark):
    before = {(r.row_key, r.qualifier): r.value for r in cells.as_of(_changes(spark), 6).collect()}
    assert before[("5", "tag:de")] == "neu"
    view = {r.row_key: (r.cells, r.n_cells) for r in cells.rows_view(cells.current_cells(_changes(spark))).collect()}
    assert view["5"] == ({"cf1:title": "", "cf2:tag:de": "alt"}, 2)


def test_scans_in_byte_order(spark):
    current = cells.current_cells(_changes(spark))
    assert sorted({r.row_key for r in cells.key_range(current, "12", "5").collect()}) == ["12", "40"]
    first = cells.first_rows(_changes(spark), 2).collect()
    assert sorted({(r.row_rank, r.row_key) for r in first}) == [(1, "12"), (2, "40")]
    cols = cells.columns(current, ["cf2:tag:de", "cf1:pages"]).collect()
    assert sorted((r.row_key, r.qualifier) for r in cols) == [("12", "pages"), ("5", "tag:de")]
    assert cells.qualifier_prefix(current, "tag").count() == 2
    ranged = cells.qualifier_range(current, "pages", "u", F.col("value").startswith("G")).collect()
    assert [r.qualifier for r in ranged] == ["title"]


def test_global_numbering_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 13 % 5000).alias("n"))
    numbered = global_row_number(df.repartition(9), ["f", "n"], "rn", partitions=6).collect()
    ordered = sorted(numbered, key=lambda r: (r.f, r.n))
    assert [r.rn for r in ordered] == list(range(1, 5001))


def test_first_rows_beyond_many_deleted_ones(spark):
    rows = [(f"{i:05}", "f", "q", i, "put", str(i)) for i in range(3000)] + [(f"{i:05}", "f", "q", 10_000 + i, "delete", None) for i in range(2990)]
    changes = spark.createDataFrame(rows, "row_key string, family string, qualifier string, seq long, op string, value string")
    assert [(r.row_rank, r.value) for r in cells.first_rows(changes, 3).orderBy("row_rank").collect()] == [(1, "2990"), (2, "2991"), (3, "2992")]
    assert cells.first_rows(changes, 50).count() == 10
    assert cells.first_rows(changes.limit(0), 3).count() == 0


def test_a_copy_gets_the_cells_that_differ(spark):
    from rillet.session import new_run_dir
    from rillet.streaming.copies import CellCopy

    schema = "row_key string, family string, qualifier string, seq long, op string, value string"
    rows = [("same", "f", "q", 1, "put", "a"), ("gone", "f", "q", 2, "put", "a"), ("empty", "f", "q", 3, "put", None), ("back", "f", "q", 4, "put", "a"),
            ("same", "f", "q", 11, "put", "a"), ("gone", "f", "q", 12, "delete", None), ("empty", "f", "q", 13, "put", ""), ("brief", "f", "q", 14, "put", "a"),
            ("brief", "f", "q", 15, "delete", None), ("new", "f", "q", 16, "put", None), ("back", "f", "q", 17, "delete", None), ("back", "f", "q", 18, "put", "a")]
    changes = spark.createDataFrame(rows + rows[:6], schema)
    copy = CellCopy(new_run_dir(spark, "copy"))
    copy.start_from(changes, 10)
    sent = {(r.row_key, r.op, r.value) for r in copy.synchronise(changes).collect()}
    assert sent == {("gone", "delete", None), ("empty", "put", ""), ("new", "put", None)}
    now = {(r.row_key, r.value) for r in cells.current_cells(changes).collect()}
    assert {(r.row_key, r.value) for r in copy.cells(spark).collect()} == now and copy.reached(spark) == 18
    assert copy.synchronise(changes).count() == 0
    more = changes.unionByName(spark.createDataFrame([("new", "f", "q", 20, "delete", None)], schema))
    assert [(r.row_key, r.op) for r in copy.synchronise(more).collect()] == [("new", "delete")]
