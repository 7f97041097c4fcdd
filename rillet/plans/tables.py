"""Jobs over the wide-column change table (``cell_changes``) and the price files
(``stock_eod_lines``, ``ohlcv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cells, stocks
from rillet.operators.numbering import global_row_number
from rillet.session import new_run_dir, prepare
from rillet.sources.tables import read_table
from rillet.streaming.copies import CellCopy

OHLCV_FAMILY = "data"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "cell_changes")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return cells.current_cells(_changes(spark, root))


def _plain(df: DataFrame) -> DataFrame:
    return df.select(*cells.CELL, "value")


def cell_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current contents of the table after all puts and deletes, in sequence order."""
    return _current(spark, root)


def cell_versions_newest(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Up to the three newest live versions of every cell."""
    return cells.cell_versions(_changes(spark, root), n)


def cell_rows_view(spark: SparkSession, root: str) -> DataFrame:
    """The current table as rows: each row key with a map of its live cells."""
    return cells.rows_view(_current(spark, root)).withColumn("n_cells", F.col("n_cells").cast("int"))


def scan_first_rows(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The first ten rows of the table in key byte order, with all their cells."""
    return cells.first_rows(_changes(spark, root), limit)


def scan_range_first_rows(spark: SparkSession, root: str, start: str = "1", stop: str = "9",
                          columns: tuple[str, ...] = ("cf1:c1", "cf1:c2", "cf2:c1", "cf2:raw:oracle"), limit: int = 10) -> DataFrame:
    """The first rows of a key range that have any of the chosen columns, with those cells."""
    in_range = cells.key_range(_changes(spark, root), start, stop)
    return cells.first_rows(cells.columns(in_range, list(columns)), limit)


def get_rows_by_key(spark: SparkSession, root: str,
                    keys: tuple[str, ...] = ("0", "1", "10", "config:global", "no-such-row")) -> DataFrame:
    """All current cells of a list of exact row keys."""
    return _plain(cells.get_rows(_current(spark, root), list(keys)))


def scan_key_range(spark: SparkSession, root: str, start: str = "10", stop: str = "2") -> DataFrame:
    """Cells of a row-key range, start inclusive, stop exclusive, in byte order."""
    return _plain(cells.key_range(_current(spark, root), start, stop))


def scan_columns(spark: SparkSession, root: str,
                 columns: tuple[str, ...] = ("cf1:c1", "cf2:raw:oracle", "meta:or")) -> DataFrame:
    """Cells of the listed family:qualifier columns."""
    return _plain(cells.columns(_current(spark, root), list(columns)))


def scan_qualifier_prefix(spark: SparkSession, root: str, prefix: str = "or") -> DataFrame:
    """Cells whose qualifier starts with a prefix, in any family."""
    return _plain(cells.qualifier_prefix(_current(spark, root), prefix))


def scan_qualifier_range_value_filter(spark: SparkSession, root: str, start: str = "c1", stop: str = "c2",
                                      value_prefix: str = "v1") -> DataFrame:
    """Cells in a qualifier range whose current value starts with a prefix."""
    return _plain(cells.qualifier_range(_current(spark, root), start, stop, F.col("value").startswith(value_prefix)))


def cells_as_of_seq(spark: SparkSession, root: str, seq: int = 100_000) -> DataFrame:
    """The table as it stood after the changes up to a sequence number."""
    return cells.as_of(_changes(spark, root), seq)


def cells_changed_since_sync(spark: SparkSession, root: str, synced: int = 1000) -> DataFrame:
    """The cells sent to a copy of the table that was last synchronised at change ``synced``.

    The copy and the change it has reached are kept in a new folder under ``spark.checkpoint.dir``.
    """
    changes = _changes(spark, root)
    copy = CellCopy(new_run_dir(spark, "table-copy"))
    copy.start_from(changes, synced)
    return copy.synchronise(changes).select(*cells.CELL, "op", "value")


def _eod(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return stocks.read_eod(read_table(spark, root, "stock_eod_lines"))


def _days(spark: SparkSession, root: str) -> DataFrame:
    return stocks.winning_days(_eod(spark, root))


def stock_thin_load(spark: SparkSession, root: str) -> DataFrame:
    """Price lines as cells keyed by date and ticker, five text cells per trading day."""
    return stocks.thin_cells(_days(spark, root))


def stock_wide_load(spark: SparkSession, root: str) -> DataFrame:
    """Price lines as cells of one row per month and ticker, five cells per trading day."""
    return stocks.wide_cells(_days(spark, root))


def stock_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """The month-per-row price table read back as rows."""
    return stocks.wide_rows(stocks.wide_cells(_days(spark, root)))


def stock_thin_rows(spark: SparkSession, root: str) -> DataFrame:
    """The date:ticker price table read back as rows: each trading day with its five cells."""
    thin = stocks.thin_cells(_days(spark, root))
    return cells.rows_view(thin, name=F.col("qualifier")).select("row_key", "cells", F.col("n_cells").cast("int"))


def stock_eod_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Price lines the loaders refuse, with the reason."""
    return stocks.rejects(_eod(spark, root))


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return stocks.daily_prices(_days(spark, root))


def stock_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, high, low, close and volume per ticker."""
    return stocks.monthly_summary(_prices(spark, root))


def stock_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change per ticker and trading day."""
    return stocks.daily_change(_prices(spark, root))


def correlated_stocks(spark: SparkSession, root: str) -> DataFrame:
    """For each stock, the five others whose daily changes have followed its own most closely."""
    return stocks.correlated(stock_daily_change(spark, root))


def stock_moving_average_20d(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-trading-day moving average of the close per ticker."""
    return stocks.moving_average(_prices(spark, root), 20)


def ohlcv_numbered_load(spark: SparkSession, root: str) -> DataFrame:
    """OHLCV files as cells under consecutive row numbers over the whole table; headers dropped."""
    prepare(spark)
    rows = stocks.read_ohlcv(read_table(spark, root, "ohlcv_lines"))
    numbered = global_row_number(rows, ["file_name", "line_no"], "row_no")
    return cells.to_cells(numbered, F.col("row_no").cast("string"), OHLCV_FAMILY,
                          {q: F.col(q) for q in stocks.OHLCV_QUALIFIERS})


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT_SQL = """
ranked AS (
  SELECT DISTINCT ON (seq) * FROM cell_changes
),
last AS (
  SELECT row_key, family, qualifier, arg_max(struct_pack(op := op, value := value, seq := seq), seq) AS c
  FROM ranked GROUP BY row_key, family, qualifier
),
current AS (SELECT row_key, family, qualifier, c.value AS value, c.seq AS seq FROM last WHERE c.op = 'put')"""

CELL_CHANGES_APPLY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT * FROM current
"""

CELL_VERSIONS_NEWEST_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM cell_changes),
d AS (
  SELECT row_key, family, qualifier, max(seq) AS last_delete FROM c WHERE op = 'delete' GROUP BY ALL
),
live AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.row_key, c.family, c.qualifier ORDER BY c.seq DESC) AS version
  FROM c LEFT JOIN d USING (row_key, family, qualifier)
  WHERE c.op = 'put' AND (d.last_delete IS NULL OR c.seq > d.last_delete)
)
SELECT row_key, family, qualifier, version::INTEGER AS version, seq, value FROM live WHERE version <= 3
"""

CELL_ROWS_VIEW_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, map_from_entries(list((family || ':' || qualifier, value))) AS cells, count(*)::INTEGER AS n_cells
FROM current GROUP BY row_key
"""

SCAN_FIRST_ROWS_SQL = f"""
WITH {_CURRENT_SQL},
k AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS row_rank FROM (SELECT DISTINCT row_key FROM current))
SELECT k.row_rank::INTEGER AS row_rank, c.row_key, c.family, c.qualifier, c.value
FROM current c JOIN k USING (row_key) WHERE k.row_rank <= 10
"""

SCAN_RANGE_FIRST_ROWS_SQL = f"""
WITH {_CURRENT_SQL},
c AS (SELECT *, dense_rank() OVER (ORDER BY row_key) AS row_rank FROM current
      WHERE row_key >= '1' AND row_key < '9' AND family || ':' || qualifier IN ('cf1:c1', 'cf1:c2', 'cf2:c1', 'cf2:raw:oracle'))
SELECT row_rank::INTEGER AS row_rank, row_key, family, qualifier, value FROM c WHERE row_rank <= 10
"""

GET_ROWS_BY_KEY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, family, qualifier, value FROM current
WHERE row_key IN ('0', '1', '10', 'config:global', 'no-such-row')
"""

SCAN_KEY_RANGE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, family, qualifier, value FROM current WHERE row_key >= '10' AND row_key < '2'
"""

SCAN_COLUMNS_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, family, qualifier, value FROM current
WHERE (family, qualifier) IN (('cf1', 'c1'), ('cf2', 'raw:oracle'), ('meta', 'or'))
"""

SCAN_QUALIFIER_PREFIX_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, family, qualifier, value FROM current WHERE starts_with(qualifier, 'or')
"""

SCAN_QUALIFIER_RANGE_VALUE_FILTER_SQL = f"""
WITH {_CURRENT_SQL}
SELECT row_key, family, qualifier, value FROM current
WHERE qualifier >= 'c1' AND qualifier < 'c2' AND starts_with(value, 'v1')
"""

CELLS_CHANGED_SINCE_SYNC_SQL = f"""
WITH {_CURRENT_SQL},
earlier AS (
  SELECT row_key, family, qualifier, arg_max(struct_pack(op := op, value := value), seq) AS w
  FROM cell_changes WHERE seq <= 1000 GROUP BY ALL
),
copy AS (SELECT row_key, family, qualifier, w.value AS value FROM earlier WHERE w.op = 'put')
SELECT row_key, family, qualifier, CASE WHEN n.seq IS NULL THEN 'delete' ELSE 'put' END AS op, n.value
FROM current n FULL JOIN copy c USING (row_key, family, qualifier)
WHERE n.seq IS NULL OR c.row_key IS NULL OR n.value IS DISTINCT FROM c.value
"""

CELLS_AS_OF_SEQ_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM cell_changes WHERE seq <= 100000),
last AS (
  SELECT row_key, family, qualifier, arg_max(struct_pack(op := op, value := value, seq := seq), seq) AS w
  FROM c GROUP BY ALL
)
SELECT row_key, family, qualifier, w.value AS value, w.seq AS seq FROM last WHERE w.op = 'put'
"""

_EOD_SQL = """
f AS (
  SELECT file_name, line_no, value,
         list_transform(string_split(value, ','),
                        lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                       THEN replace(x[2:-2], '""', '"') ELSE x END) AS p
  FROM stock_eod_lines
),
checked AS (
  SELECT *, CASE WHEN value = '' THEN 'blank'
                 WHEN len(p) <> 7 THEN 'field_count'
                 WHEN NOT regexp_full_match(p[2], '[0-9]{8}') THEN 'bad_date' END AS reason
  FROM f
),
days AS (
  SELECT p[1] AS ticker, p[2] AS trade_date,
         arg_max(p, (file_name, line_no)) AS w
  FROM checked WHERE reason IS NULL GROUP BY 1, 2
),
cells AS (
  SELECT ticker, trade_date, unnest(['op', 'hp', 'lp', 'cp', 'v']) AS q, unnest(w[3:7]) AS value FROM days
),
prices AS (
  SELECT ticker, trade_date, TRY_CAST(w[3] AS DECIMAL(18, 4)) AS "open", TRY_CAST(w[4] AS DECIMAL(18, 4)) AS high,
         TRY_CAST(w[5] AS DECIMAL(18, 4)) AS low, TRY_CAST(w[6] AS DECIMAL(18, 4)) AS "close",
         CASE WHEN regexp_full_match(w[7], '[+-]?[0-9]+') THEN TRY_CAST(w[7] AS BIGINT) END AS volume
  FROM days
),
valid AS (
  SELECT * FROM prices
  WHERE "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL AND volume IS NOT NULL
)"""

STOCK_THIN_LOAD_SQL = f"""
WITH {_EOD_SQL}
SELECT trade_date || ':' || ticker AS row_key, 'sd' AS family, q AS qualifier, value FROM cells
"""

STOCK_WIDE_LOAD_SQL = f"""
WITH {_EOD_SQL}
SELECT trade_date[1:6] || ',' || ticker AS row_key, 'sd' AS family, trade_date || ',' || q AS qualifier, value
FROM cells
"""

STOCK_WIDE_ROWS_SQL = f"""
WITH {_EOD_SQL}
SELECT trade_date[1:6] || ',' || ticker AS row_key,
       map_from_entries(list((trade_date || ',' || q, value))) AS cells, count(*)::INTEGER AS n_cells,
       min(trade_date) AS first_day, max(trade_date) AS last_day
FROM cells GROUP BY 1
"""

STOCK_EOD_REJECTS_SQL = f"""
WITH {_EOD_SQL}
SELECT file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL
"""

STOCK_MONTHLY_SUMMARY_SQL = f"""
WITH {_EOD_SQL}
SELECT ticker, trade_date[1:6] AS month, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_min("open", trade_date) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", trade_date) AS "close", sum(volume)::BIGINT AS volume, count(*)::INTEGER AS trading_days
FROM valid GROUP BY ALL
"""

STOCK_DAILY_CHANGE_SQL = f"""
WITH {_EOD_SQL},
l AS (SELECT ticker, trade_date, "close", lag("close") OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM valid)
SELECT ticker, trade_date, "close", prev_close, ("close" - prev_close)::DECIMAL(18, 4) AS change,
       CASE WHEN prev_close <> 0 THEN ("close" - prev_close)::DOUBLE / prev_close::DOUBLE END AS pct_change
FROM l
"""

CORRELATED_STOCKS_SQL = f"""
WITH c AS ({STOCK_DAILY_CHANGE_SQL}),
p AS (
  SELECT a.ticker, b.ticker AS other_ticker, count(*) AS days, corr(a.pct_change, b.pct_change) AS correlation
  FROM c a JOIN c b ON a.trade_date = b.trade_date AND a.ticker != b.ticker AND a.pct_change IS NOT NULL AND b.pct_change IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.pct_change) < max(a.pct_change) AND min(b.pct_change) < max(b.pct_change)
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, encode(other_ticker)) AS rank, other_ticker, days, correlation
FROM p QUALIFY rank <= 5
"""

STOCK_MOVING_AVERAGE_20D_SQL = f"""
WITH {_EOD_SQL}
SELECT ticker, trade_date, "close",
       avg("close"::DOUBLE) OVER w AS ma20, (count(*) OVER w)::INTEGER AS n_days
FROM valid
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

OHLCV_NUMBERED_LOAD_SQL = """
WITH f AS (
  SELECT file_name, line_no, string_split(value, ',') AS p FROM ohlcv_lines
),
kept AS (
  SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS n FROM f WHERE p[1] <> 'Date' AND len(p) = 6
)
SELECT n::VARCHAR AS row_key, 'data' AS family,
       unnest(['date', 'open', 'high', 'low', 'close', 'volume']) AS qualifier, unnest(p) AS value
FROM kept
"""

STOCK_THIN_ROWS_SQL = f"""
WITH {_EOD_SQL}
SELECT trade_date || ':' || ticker AS row_key, map_from_entries(list((q, value))) AS cells, count(*)::INTEGER AS n_cells
FROM cells GROUP BY 1
"""
