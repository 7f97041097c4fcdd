"""End-of-day price lines: CSV reading, validation, the thin and wide cell layouts, and
daily, monthly and moving-window price analytics.

A price line is ``ticker,yyyyMMdd,open,high,low,close,volume``, all text. Values are carried
as the source text into cells (``10.50`` stays ``10.50``); analytics read them as decimals.
When lines repeat a (ticker, trade_date), the line with the greatest (file_name, line_no)
wins all five cells of that day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.cells import to_cells
from rillet.operators.correlation import best_in_blocks
from rillet.session import materialize

# A field with the comma before it: wholly in double quotes, or else up to the next comma.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
EOD_FIELDS = ["ticker", "trade_date", "open", "high", "low", "close", "volume"]
# Cell qualifiers of the five daily values, in field order.
EOD_QUALIFIERS = {"op": "open", "hp": "high", "lp": "low", "cp": "close", "v": "volume"}
OHLCV_QUALIFIERS = ["date", "open", "high", "low", "close", "volume"]
STOCK_FAMILY = "sd"
PRICE = "decimal(18,4)"
BLOCK_TICKERS = 512  # compared at once by one task


def csv_fields(value: Column | str) -> Column:
    """The line's CSV fields. A field wholly in double quotes may hold commas and loses the quotes (a
    doubled quote inside stands for one); any other quote is an ordinary character. No trimming."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.regexp_extract_all(F.concat(F.lit(","), v), F.lit(CSV_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.substr(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(parts, unquote)


def read_eod(lines: DataFrame) -> DataFrame:
    """Lines plus ``reason`` (NULL when accepted) and the seven named fields."""
    f = F.col("_f")
    reason = (F.when(F.col("value") == F.lit(""), F.lit("blank"))
              .when(F.size(f) != F.lit(7), F.lit("field_count"))
              .when(~F.coalesce(F.get(f, 1).rlike(r"^[0-9]{8}\z"), F.lit(False)), F.lit("bad_date")))
    staged = lines.select("*", csv_fields("value").alias("_f"))
    return staged.select(*lines.columns, reason.alias("reason"),
                         *[F.get(f, i).alias(n) for i, n in enumerate(EOD_FIELDS)])


def rejects(read: DataFrame) -> DataFrame:
    return read.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def winning_days(read: DataFrame) -> DataFrame:
    """One accepted line per (ticker, trade_date): the greatest (file_name, line_no)."""
    fields = [n for n in EOD_FIELDS if n not in ("ticker", "trade_date")]
    best = F.max_by(F.struct(*fields), F.struct("file_name", "line_no"))
    return (read.where(F.col("reason").isNull()).groupBy("ticker", "trade_date").agg(best.alias("d"))
            .select("ticker", "trade_date", "d.*"))


def thin_cells(days: DataFrame) -> DataFrame:
    """Row ``<trade_date>:<ticker>``, family ``sd``, qualifiers op, hp, lp, cp, v."""
    key = F.concat(F.col("trade_date"), F.lit(":"), F.col("ticker"))
    return to_cells(days, key, STOCK_FAMILY, {q: F.col(c) for q, c in EOD_QUALIFIERS.items()})


def wide_cells(days: DataFrame) -> DataFrame:
    """Row ``<yyyyMM>,<ticker>``, family ``sd``, qualifiers ``<trade_date>,op`` to ``<trade_date>,v``."""
    key = F.concat(F.substr("trade_date", F.lit(1), F.lit(6)), F.lit(","), F.col("ticker"))
    entries = F.array(*[F.struct(F.concat(F.col("trade_date"), F.lit("," + q)).alias("qualifier"),
                                 F.col(c).alias("value")) for q, c in EOD_QUALIFIERS.items()])
    return (days.select(key.alias("row_key"), F.inline(entries))
            .select("row_key", F.lit(STOCK_FAMILY).alias("family"), "qualifier", "value"))


def wide_rows(cells: DataFrame) -> DataFrame:
    """Month rows: qualifier-to-value map (at most five cells per trading day), first and last day."""
    day = F.substring_index("qualifier", ",", 1)
    entries = F.sort_array(F.collect_list(F.struct("qualifier", "value")))
    return (cells.groupBy("row_key")
            .agg(F.map_from_entries(entries).alias("cells"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
            .select("row_key", "cells", F.size("cells").alias("n_cells"), "first_day", "last_day"))


def daily_prices(days: DataFrame) -> DataFrame:
    """Winning days with numeric values: prices as decimals, volume as a whole number.
    A day where any of the five is not numeric is skipped."""
    typed = days.select("ticker", "trade_date",
                        *[F.col(c).try_cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
                        F.when(F.col("volume").rlike(r"^[+-]?[0-9]+\z"), F.col("volume").try_cast("long")).alias("volume"))
    return typed.dropna(subset=["open", "high", "low", "close", "volume"])


def monthly_summary(prices: DataFrame) -> DataFrame:
    """Per ticker and month: first and last day, open of the first, close of the last, range and volume."""
    return (prices.groupBy("ticker", F.substr("trade_date", F.lit(1), F.lit(6)).alias("month"))
            .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                 F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "trade_date").alias("close"),
                 F.sum("volume").alias("volume"), F.count("*").cast("int").alias("trading_days")))


def daily_change(prices: DataFrame) -> DataFrame:
    """Close-to-close change per ticker and trading day."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = F.lag("close").over(w)
    out = prices.select("ticker", "trade_date", "close", prev.alias("prev_close"))
    change = (F.col("close") - F.col("prev_close")).cast(PRICE)
    pct = F.when(F.col("prev_close") != F.lit(0), change.cast("double") / F.col("prev_close").cast("double"))
    return out.select("ticker", "trade_date", "close", "prev_close", change.alias("change"), pct.alias("pct_change"))


def moving_average(prices: DataFrame, days: int = 20) -> DataFrame:
    """Mean close over each trading day and up to ``days - 1`` earlier ones of the same ticker."""
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-(days - 1), 0)
    return prices.select("ticker", "trade_date", "close", F.avg(F.col("close").cast("double")).over(w).alias("ma20"),
                         F.count("close").over(w).cast("int").alias("n_days"))


def correlated(changes: DataFrame, k: int = 5, least_days: int = 60) -> DataFrame:
    """``ticker, rank, other_ticker, days, correlation``: for each ticker, the ``k`` others whose ``pct_change`` has
    the highest Pearson correlation with its own, over the days that both have.

    A pair needs ``least_days`` days and a change in both series. Tickers are dealt into blocks, and each pair of
    blocks is compared by matrix products, which leave only the ``k`` best of a block for each ticker. Correlations
    that agree to twelve places, which is as far as they are exact, rank by ``other_ticker``.
    """
    day = F.struct(F.col("trade_date").cast("int").alias("day"), F.col("pct_change").alias("change"))
    series = (changes.where("pct_change IS NOT NULL").groupBy("ticker").agg(F.sort_array(F.collect_list(day)).alias("s"))
              .where(F.size("s") >= least_days).select("ticker", F.col("s.day").alias("days"), F.col("s.change").alias("changes")))
    series = materialize(series, "price-changes")
    blocks = math.ceil(max(series.count(), 1) / BLOCK_TICKERS)
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    met = series.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = met.select("*", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")).drop("_other")
    best = pairs.groupBy("low", "high").applyInArrow(
        lambda table: best_in_blocks(table, k, least_days), "ticker string, other_ticker string, days long, correlation double")
    order = Window.partitionBy("ticker").orderBy(F.desc(F.round("correlation", 12)), "other_ticker")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "other_ticker", "days", "correlation")


def read_ohlcv(lines: DataFrame) -> DataFrame:
    """Single-ticker OHLCV lines: header lines (first field ``Date``) dropped wherever they
    occur; lines of exactly six fields accepted with their fields as text."""
    staged = lines.select("*", csv_fields("value").alias("_f"))
    f = F.col("_f")
    kept = staged.where(~F.coalesce(F.get(f, 0) == F.lit("Date"), F.lit(False)) & (F.size(f) == F.lit(6)))
    return kept.select(*lines.columns, *[F.get(f, i).alias(n) for i, n in enumerate(OHLCV_QUALIFIERS)])
