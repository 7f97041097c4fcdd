"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors become integers, so every score is exact. Rows are packed into tiles of a few hundred to a
thousand, and anchor tiles meet candidate tiles on a grid of lanes. A tile pair is multiplied by
Strassen's recursion. Each task keeps the best rows of every anchor as it goes through its tiles, and
two such lists merge into one, so what leaves a task doesn't grow with the rows it has seen.

The anchors' positives are found first. Tiles hold neighbouring labels: that pass multiplies only
pairs of tiles with a label in common, the second one only pairs with different labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import materialize

SCALE = 256
ANCHOR_ROWS, CANDIDATE_ROWS = 256, 1024
LEAF = 16  # below this size plain multiplication is faster
NONE = np.int64(-2**63 + 1)  # score of an empty place in a list of best rows
NO_ID = np.int64(2**63 - 1)
TILE = "tile long, low int, high int, ids binary, labels binary, vectors binary, goals binary"


# ---------------------------------------------------------------- arithmetic on one tile pair

def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of quarter size at each step.
    Odd sizes are padded with zeros."""
    rows, columns = a.shape[0], b.shape[1]
    if min(*a.shape, columns) <= LEAF:
        return a @ b
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``most`` highest allowed scores of each row; of equal ones those with
    smaller ids. ``ids`` ascends. Free places have the score NONE."""
    scores = np.where(allowed, scores, NONE)
    if scores.shape[1] < most:
        short = most - scores.shape[1]
        scores, ids = np.pad(scores, [(0, 0), (0, short)], constant_values=NONE), np.pad(ids, (0, short), constant_values=NO_ID)
    last = np.partition(scores, -most, axis=1)[:, [-most]]
    above, equal = scores > last, scores == last
    kept = above | equal & (np.cumsum(equal, axis=1) <= most - above.sum(axis=1, keepdims=True))
    found = scores[kept].reshape(-1, most)
    return found, np.where(found == NONE, NO_ID, np.broadcast_to(ids, scores.shape)[kept].reshape(-1, most))


def merge(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two lists of best rows, along the last axis."""
    scores, ids = (np.concatenate(pair, axis=-1) for pair in zip(left, right, strict=True))
    order = np.lexsort((ids, -scores), axis=-1)[..., :left[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


# ---------------------------------------------------------------- tiles

def integer_rows(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that take part: every component x is ``floor(256 * x)``.

    A row without an id or label, without a vector, or with a null or infinite component takes no
    part. Of rows with one id the smallest by label and vector counts. Components are kept within
    2**23, so that no score of up to 4,096 components leaves 64 bits.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), x.alias("x")).where(
        "id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL AND forall(x, v -> v IS NOT NULL AND abs(v) < double('infinity'))")
    limit = float(2**23)
    scaled = F.transform("x", lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(limit)), F.lit(-limit))).cast("long"))
    return (whole.select("id", F.struct("label", scaled.alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows in label order as tiles of up to ``size``, each a block of numbers with its range of labels.

    ``goals`` has, for anchors, the scores of their positives. Hot labels spread over many tiles.
    """
    goals = "goals" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                lengths = pc.list_value_length(part.column("vector")).to_numpy()
                block = np.zeros((len(part), lengths.max()), np.int64)  # shorter vectors end in zeros
                block[np.arange(lengths.max()) < lengths[:, None]] = part.column("vector").flatten().to_numpy()
                labels = part.column("label").to_numpy()
                ids = part.column("id").to_numpy()
                wanted = np.array(part.column("goals").to_pylist(), np.int64).tobytes() if goals else b""
                yield pa.RecordBatch.from_pylist([{
                    "tile": int(ids[0]), "low": int(labels.min()), "high": int(labels.max()), "ids": ids.astype(np.int64).tobytes(),
                    "labels": labels.astype(np.int32).tobytes(), "vectors": block.tobytes(), "goals": wanted}], schema)

    schema = pa.schema([("tile", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), *((n, pa.binary()) for n in ("ids", "labels", "vectors", "goals"))])
    return rows.repartitionByRange("label", "id").sortWithinPartitions("label", "id").mapInArrow(run, TILE)


def _meet(anchors: DataFrame, candidates: DataFrame, lanes: int, same_label: bool) -> DataFrame:
    """Every pair of an anchor tile and a candidate tile that can hold wanted rows. Candidates are dealt
    over lanes; anchor tiles, a small part of the rows, go to all of them.

    The copies of a tile compress to almost nothing, so by size alone the join would send all of them
    through the driver. Merged by lane, they stay on the executors, each tile's pairs in a row."""
    to_all = anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    dealt = candidates.select(F.pmod(F.xxhash64("tile"), F.lit(lanes)).cast("int").alias("lane"),
                              *[F.col(c).alias(f"other_{c}") for c in ("low", "high", "ids", "labels", "vectors")])
    pairs = to_all.hint("merge").join(dealt.hint("merge"), "lane")
    if same_label:
        return pairs.where("low <= other_high AND other_low <= high")
    return pairs.where("low != high OR other_low != other_high OR low != other_low")


def _search(pairs: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``anchor, goal, id, score``: each task's best rows for every anchor; with ``same_label`` its
    positives, else for each goal (a positive's score) the other-label rows in that goal's window."""
    schema = pa.schema([(n, pa.int64()) for n in ("anchor", "goal", "id", "score")])

    def rows(anchors: np.ndarray, goals: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        scores, ids = found
        wanted = ids != NO_ID
        shape = scores.shape
        columns = np.broadcast_to(anchors[:, None, None], shape), np.broadcast_to(goals[:, :, None], shape), ids, scores
        return pa.RecordBatch.from_arrays([pa.array(c[wanted]) for c in columns], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
                others, other_labels = np.frombuffer(row["other_ids"], np.int64), np.frombuffer(row["other_labels"], np.int32)
                a, b = (np.frombuffer(row[c], np.int64).reshape(len(n), -1) for c, n in (("vectors", ids), ("other_vectors", others)))
                width = min(a.shape[1], b.shape[1])
                scores = multiply(a[:, :width], b[:, :width].T)
                equal = labels[:, None] == other_labels
                if same_label:
                    goals = np.zeros((len(ids), 1), np.int64)
                    found = [best(scores, equal & (ids[:, None] != others), others, most)]
                else:
                    goals = np.frombuffer(row["goals"], np.int64).reshape(len(ids), -1)
                    # 30 * goal <= 100 * score <= 90 * goal, in whole numbers
                    found = [best(scores, ~equal & (scores >= -(-3 * g // 10)) & (scores <= 9 * g // 10), others, most) for g in goals.T[:, :, None]]
                found = tuple(np.stack(x, axis=1) for x in zip(*found, strict=True))
                if current is not None and current[0] == row["tile"]:
                    held = merge(held, found)
                    continue
                if current is not None:
                    yield rows(*current[1:], held)
                current, held = (row["tile"], ids, goals), found
        if current is not None:
            yield rows(*current[1:], held)

    return pairs.mapInArrow(run, "anchor long, goal long, id long, score long")


def _first(found: DataFrame, group: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


# ---------------------------------------------------------------- the operator

def hard_negatives(rows: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 10) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; the condition ``anchors`` on ``vec_id`` names the query
    rows. An anchor's positives are its ``positives`` highest-scoring other rows of the same label. For
    each of them the ``negatives`` highest-scoring rows of other labels follow whose score lies between
    30 % and 90 % of the positive's. Equal scores go by ascending id. Shorter vectors count as ending
    in zeros, so an empty one scores 0 with every row. See ``integer_rows`` for rows that take no part.
    """
    whole = materialize(integer_rows(rows), "vectors")
    candidates = materialize(tiles(whole, CANDIDATE_ROWS), "vector-tiles")
    # Both the copies of anchor tiles and the tiles in a lane grow with the root of the candidates.
    lanes = math.ceil(4 * math.sqrt(max(candidates.count(), 1)))
    queries = whole.withColumnRenamed("id", "vec_id").where(anchors).withColumnRenamed("vec_id", "id")
    found = _search(_meet(tiles(queries, ANCHOR_ROWS), candidates, lanes, True), positives, True)
    positive = materialize(_first(found, ["anchor"], positives).select("anchor", "rank", "id", "score"), "positives")

    # Positives of equal score share a window. No row lies in the window of a goal below zero.
    filled = F.concat(F.collect_set("score"), F.array_repeat(F.lit(-1).cast("long"), positives))
    goals = positive.groupBy(F.col("anchor").alias("id")).agg(F.slice(filled, 1, positives).alias("goals"))
    windows = _search(_meet(tiles(queries.join(goals, "id"), ANCHOR_ROWS), candidates, lanes, False), negatives, False)
    negative = _first(windows, ["anchor", "goal"], negatives)
    return (positive.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("goal"))
            .join(negative, ["anchor", "goal"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    F.col("goal").alias("positive_score"), F.col("score").alias("negative_score")))
