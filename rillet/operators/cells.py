"""A wide-column table kept as a change table of cell puts and deletes.

A cell is ``(row_key, family, qualifier)``, compared as exact text. The change table holds
``row_key, family, qualifier, seq, op, value``, one change per ``seq``; the change with the
highest ``seq`` decides a cell: a put leaves its value, a delete leaves no cell, so a delete
hides every earlier version and a later put brings the cell back. Row keys sort by their
UTF-8 bytes, which is Spark's default string order (``'10' < '2' < 'a'``).

Reads are filters on the current cells. Filters on the row key or the column only touch the
grouping columns, so Catalyst pushes them below the aggregation into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
PUT = "put"
DELETE = "delete"
WIDEST_RANGE = 100_000


def current_cells(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The live cells: ``row_key, family, qualifier, value, seq`` of each cell's last change, when a put.
    ``keep`` names columns that depend on the row key alone; they come first.

    ``max_by`` is combined per task before the shuffle, so a much-rewritten cell sends one
    partial result per task, not all of its changes.
    """
    last = changes.groupBy(*keep, *CELL).agg(F.max_by(F.struct("op", "value", "seq"), "seq").alias("c"))
    return last.where(F.col("c.op") == F.lit(PUT)).select(
        *keep, *CELL, F.col("c.value").alias("value"), F.col("c.seq").alias("seq"))


def as_of(changes: DataFrame, seq: int) -> DataFrame:
    """The table as it stood after the changes up to and including ``seq``."""
    return current_cells(changes.where(F.col("seq") <= F.lit(seq)))


def changed_since(changes: DataFrame, seq: int) -> DataFrame:
    """What brings a copy of the table as of ``seq`` up to date: ``row_key, family, qualifier, op, value`` for each
    cell that differs, a put of its current value or a delete.

    Both states come from one pass: a cell's last change up to ``seq`` and its last change of all.
    """
    def state(upto: Column) -> Column:
        return F.max_by(F.when(upto & (F.col("op") == PUT), F.struct("value")), F.when(upto, F.col("seq")))

    both = changes.groupBy(*CELL).agg(state(F.col("seq") <= F.lit(seq)).alias("old"), state(F.lit(True)).alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *CELL, F.when(F.col("new").isNull(), F.lit(DELETE)).otherwise(F.lit(PUT)).alias("op"), F.col("new.value").alias("value"))


def apply_changes(cells: DataFrame, sent: DataFrame) -> DataFrame:
    """A copy's cells (row_key, family, qualifier, value) after the rows of ``changed_since``."""
    kept = cells.join(sent.select(*CELL), CELL, "left_anti")
    return kept.select(*CELL, "value").unionByName(sent.where(F.col("op") == PUT).select(*CELL, "value"))


def cell_versions(changes: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` newest live versions of each cell: puts newer than the cell's last delete.

    Only a cell's ``n`` newest changes can matter: the versions are the puts among them that
    come before the newest delete. ``dense_rank`` lets repeated copies of one change share a
    rank, and Spark cuts each cell to ``n`` ranks before the shuffle.
    """
    w = Window.partitionBy(*CELL).orderBy(F.col("seq").desc())
    newest = changes.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    newest = newest.dropDuplicates(CELL + ["seq"])
    cw = Window.partitionBy(*CELL)
    first_delete = F.min(F.when(F.col("op") == F.lit(DELETE), F.col("_rank"))).over(cw)
    kept = newest.withColumn("_first_delete", first_delete).where(
        (F.col("op") == F.lit(PUT)) & (F.col("_first_delete").isNull() | (F.col("_rank") < F.col("_first_delete"))))
    return kept.select(*CELL, F.col("_rank").cast("int").alias("version"), "seq", "value")


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """A snapshot of cells without the deleted ones (``deletes`` lists row_key, family, qualifier)."""
    return cells.join(deletes.select(*CELL).distinct(), CELL, "left_anti")


def column_name(family: Column | str = "family", qualifier: Column | str = "qualifier") -> Column:
    f = F.col(family) if isinstance(family, str) else family
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return F.concat(f, F.lit(":"), q)


def rows_view(cells: DataFrame, key: str = "row_key", name: Column | None = None, count_name: str = "n_cells") -> DataFrame:
    """One row per key: ``cells`` maps each ``family:qualifier`` (or ``name``) to its value."""
    entry = F.struct((name if name is not None else column_name()).alias("k"), F.col("value").alias("v"))
    return (cells.groupBy(key).agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("cells"))
            .withColumn(count_name, F.size("cells")))


def first_rows(changes: DataFrame, limit: int = 10) -> DataFrame:
    """All live cells of the first ``limit`` row keys in byte order, with each key's ``row_rank``.

    The limit counts rows, not cells. Only live rows count, so the table is searched from its start in growing
    ranges of keys until enough of them are live. A range reads operations only; the values of the (at most
    ``limit``) chosen rows are read last.
    """
    live, rest, size = [], changes, 4 * limit
    while len(live) < limit:
        ahead = rest.select("row_key").distinct().orderBy("row_key").limit(size)
        last = ahead.agg(F.max("row_key")).first()[0] if size < WIDEST_RANGE else None  # few rows are live: search all the rest
        span = rest if last is None else rest.where(F.col("row_key") <= F.lit(last))
        found = (span.groupBy(*CELL).agg(F.max_by("op", "seq").alias("op")).where(F.col("op") == F.lit(PUT))
                 .select("row_key").distinct().orderBy("row_key").limit(limit - len(live)))
        live += [row.row_key for row in found.collect()]
        if last is None:
            break
        rest, size = changes.where(F.col("row_key") > F.lit(last)), 4 * size
    rank = F.array_position(F.array(*map(F.lit, live)).cast("array<string>"), F.col("row_key")).cast("int")
    chosen = changes.where(F.col("row_key").isin(live)).withColumn("row_rank", rank)
    return current_cells(chosen, keep=("row_rank",)).select("row_rank", *CELL, "value")


def get_rows(cells: DataFrame, keys: list[str]) -> DataFrame:
    """All cells of the exact row keys listed."""
    return cells.where(F.col("row_key").isin(*keys))


def key_range(cells: DataFrame, start: str, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order; no ``stop`` scans to the end."""
    cond = F.col("row_key") >= F.lit(start)
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def split_column(spec: str) -> tuple[str, str]:
    """``family:qualifier`` split at the first colon; the qualifier may hold more colons."""
    family, _, qualifier = spec.partition(":")
    return family, qualifier


def columns(cells: DataFrame, specs: list[str]) -> DataFrame:
    """Cells of the listed ``family:qualifier`` columns."""
    cond = F.lit(False)
    for family, qualifier in map(split_column, specs):
        cond = cond | ((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    return cells.where(cond)


def qualifier_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells whose qualifier starts with ``prefix``, in any family."""
    return cells.where(F.col("qualifier").startswith(prefix))


def qualifier_range(cells: DataFrame, start: str, stop: str, value_filter: Column | None = None) -> DataFrame:
    """Cells with ``start <= qualifier < stop`` whose value passes ``value_filter``."""
    cond = (F.col("qualifier") >= F.lit(start)) & (F.col("qualifier") < F.lit(stop))
    if value_filter is not None:
        cond = cond & F.coalesce(value_filter, F.lit(False))
    return cells.where(cond)


def to_cells(df: DataFrame, key: Column, family: str, columns_by_qualifier: dict[str, Column],
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Named columns of each row as text cells of one family: ``row_key, family, qualifier, value``.
    The columns ``keep`` of a row follow on each of its cells."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), c.cast("string").alias("value"))
                        for q, c in columns_by_qualifier.items()])
    return (df.select(key.alias("row_key"), *keep, F.inline(entries))
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value", *keep))
