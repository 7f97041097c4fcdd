"""Department traffic: which log lines are department visits, and windowed visit counts.

A visit is a line whose request path (token 6 of the line split on single spaces) has
``department`` as its second ``/``-separated element, case-sensitive. The department name
is the third element verbatim: no URL decoding, query string kept, NULL for ``/department``
and ``''`` for ``/department/``. Method and status play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import token
from rillet.functions.time import log_time

SLIDING_WINDOW = "60 seconds"
SLIDING_STEP = "20 seconds"
TUMBLING_WINDOW = "20 seconds"


def is_department_path(path: Column | str) -> Column:
    return F.coalesce(token(path, "/", 1) == F.lit("department"), F.lit(False))


def department_of(path: Column | str) -> Column:
    return token(path, "/", 2)


def department_visits(lines: DataFrame, value: str = "value", time: Column | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Department visits among raw lines: ``department_name`` and ``visit_time``.

    ``visit_time`` defaults to the time written in the line (token 3, read as UTC with the
    offset ignored); pass another column, such as a record timestamp, to time visits by it.
    """
    path = token(value, " ", 6)
    t = time if time is not None else log_time(token(value, " ", 3))
    return (lines.where(is_department_path(path))
            .select(*(keep or []), department_of(path).alias("department_name"), t.alias("visit_time")))


def _flatten_window(df: DataFrame, count_name: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "department_name", count_name)


def sliding_counts(visits: DataFrame, window: str = SLIDING_WINDOW, step: str = SLIDING_STEP,
                   count_name: str = "department_count", flatten: bool = True) -> DataFrame:
    """Visits per department in epoch-aligned, half-open sliding windows on ``visit_time``.

    Each timed visit counts in ``window / step`` windows; a visit with a NULL time in none.
    """
    agg = (visits.where(F.col("visit_time").isNotNull())
           .groupBy(F.window("visit_time", window, step).alias("window"), "department_name")
           .agg(F.count("*").alias(count_name)))
    return _flatten_window(agg, count_name) if flatten else agg


def tumbling_counts(visits: DataFrame, window: str = TUMBLING_WINDOW, count_name: str = "count",
                    flatten: bool = True) -> DataFrame:
    """Visits per department in epoch-aligned tumbling windows on ``visit_time``."""
    agg = (visits.where(F.col("visit_time").isNotNull())
           .groupBy(F.window("visit_time", window).alias("window"), "department_name")
           .agg(F.count("*").alias(count_name)))
    return _flatten_window(agg, count_name) if flatten else agg


def watermarked_sliding_counts(visits: DataFrame, lateness: str, window: str = SLIDING_WINDOW,
                               step: str = SLIDING_STEP, count_name: str = "department_count") -> DataFrame:
    """Sliding counts with a lateness bound: rows older than the watermark are dropped, and in
    append mode a window is emitted once, when the watermark passes its end, and its state freed."""
    timed = visits.where(F.col("visit_time").isNotNull()).withWatermark("visit_time", lateness)
    agg = (timed.groupBy(F.window("visit_time", window, step).alias("window"), "department_name")
           .agg(F.count("*").alias(count_name)))
    return _flatten_window(agg, count_name)


def anomalous_minutes(visits: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Department minutes whose visit count exceeds the department's mean by ``sigmas`` standard deviations.

    Mean and population standard deviation are over the department's minutes with at least
    one visit. The per-department window runs over minute counts, at most 1,440 a day.
    """
    per_minute = (visits.where(F.col("visit_time").isNotNull())
                  .groupBy("department_name", F.date_trunc("minute", "visit_time").alias("minute"))
                  .agg(F.count("*").alias("visits")))
    w = Window.partitionBy("department_name")
    stats = per_minute.select("*", F.avg("visits").over(w).alias("dept_mean"),
                              F.stddev_pop("visits").over(w).alias("dept_sd"))
    return stats.where(F.col("visits") > F.col("dept_mean") + F.lit(sigmas) * F.col("dept_sd"))


