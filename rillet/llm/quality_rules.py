"""Rejecting documents whose text statistics are outliers among those of their language and source.

For each language and source the minimum covariance determinant gives a centre and covariance of
the statistics that outliers don't influence: starting from medians, each step keeps the share of
documents nearest to the centre and estimates both anew from them, until nothing changes. A
document far from the centre, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Transformed statistics, each with the standard deviation that it has at least: an ordinary
# document may have one repeated line or a few symbols where most have none.
STATISTICS = {"word_length": 0.12, "symbol_share": 0.06, "capital_share": 0.08, "line_repeats": 0.2, "word_repeats": 0.15}
COVERAGE = 0.75
SMALLEST_GROUP = 100
STEPS = 20
# 0.9999 quantile of the chi-squared distribution with five degrees of freedom, and its median.
CUTOFF, MEDIAN = 25.74, 4.351


def _repeated_words(windows: Column) -> Column:
    """Words in windows whose hash occurs again, from the hashes in text order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    met = F.zip_with(placed, F.slice(placed, 2, F.greatest(F.size(windows), F.lit(1))),
                     lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(met, lambda x: x.isNotNull()))))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, i: F.struct(
        (i + WINDOW).alias("end"), (done.n + i + WINDOW - F.greatest(done.end, i)).alias("n")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered.n).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repetition for the whole text of every row."""
    def paired(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.array_remove(F.split(text, GAP), "").alias("words"),
        F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)).alias("lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_capitals"))
    hashed = split.select("doc_id", "lang", "source", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
                          F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          F.transform("words", lambda word: F.xxhash64(word)).alias("one"))
    doubled = hashed.withColumn("two", paired(F.col("one"), 1)).withColumn("four", paired(F.col("two"), 2))
    windows = F.slice(paired(F.col("four"), 4), 1, F.greatest(F.col("n_words").cast("int") - (WINDOW - 1), F.lit(0)))
    return (doubled.withColumn("windows", windows).withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
            .drop("one", "two", "four", "windows"))


def _measures(rows: DataFrame) -> DataFrame:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return rows.withColumns({
        "word_length": F.log1p(F.col("word_chars") / words), "symbol_share": F.sqrt(F.col("n_symbols") / chars),
        "capital_share": F.sqrt(F.col("n_capitals") / chars),
        "line_repeats": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "word_repeats": F.sqrt(F.col("n_repeat_words") / words)})


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``: language and source, or the language alone for small sources."""
    counts = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    group = F.when(F.col("n") >= SMALLEST_GROUP, F.struct("lang", "source")).otherwise(F.struct("lang", F.lit(None).cast("string").alias("source")))
    return rows.join(counts.select("lang", "source", group.alias("group")), ["lang", "source"])


def _factor(moments: DataFrame) -> DataFrame:
    """Centre and lower Cholesky factor ``l_i_j`` of each group's covariance."""
    names = list(STATISTICS)
    for i, row in enumerate(names):
        for j, column in enumerate(names[:i + 1]):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(STATISTICS[row] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments.select("group", *[f"m_{i}" for i in range(len(names))], *[c for c in moments.columns if c[:2] == "l_"])


def _with_distance(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, done in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * done
        solved.append(rest / F.col(f"l_{i}_{i}"))
    distance = sum((x * x for x in solved[1:]), solved[0] * solved[0])
    return rows.join(shapes, "group").withColumn("distance", distance).drop(*[c for c in shapes.columns if c != "group"])


def robust_shapes(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant centre and factor of each group."""
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    middles = rows.groupBy("group").agg(*[F.percentile_approx(name, 0.5, 1000).alias(f"m_{i}") for i, name in enumerate(names)])
    shapes = middles.select("*", *[F.lit(STATISTICS[names[i]] if i == j else 0.0).alias(f"l_{i}_{j}") for i, j in pairs])
    before = None
    for _ in range(STEPS):
        placed = _with_distance(rows, shapes)
        near = placed.groupBy("group").agg(F.percentile_approx("distance", COVERAGE, 1000).alias("edge"))
        moments = placed.join(near, "group").where("distance <= edge").groupBy("group").agg(
            *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs])
        shapes = materialize(_factor(moments), "group-shapes")
        size = shapes.agg(F.sum(sum((F.log(f"l_{i}_{i}") for i in range(1, len(names))), F.log("l_0_0")))).first()[0]
        if size is None or before is not None and abs(before - size) <= 1e-3 * max(1.0, abs(size)):
            break
        before = size
    return shapes


def quality_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Reads ``doc_id, text, lang, source``. ``base_failed`` marks texts of under 20 words, null and
    empty ones included, and those with over 30 % of their words in repeated passages; they don't
    take part in the estimates. Rows without a language or source form groups of their own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = materialize(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    rows = _grouped(_measures(counted.where("NOT base_failed")))
    rows = materialize(rows, "grouped-statistics")
    placed = _with_distance(rows, robust_shapes(rows))
    # Covariances of the nearest documents are too small for all; the median distance tells by how much.
    scale = placed.groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale"))
    judged = placed.join(scale, "group").withColumn("distance", F.col("distance") / F.col("scale")).withColumn("kept", F.col("distance") <= CUTOFF)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "distance", "kept").unionByName(
        counted.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
