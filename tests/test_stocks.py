"""Price line reading, the two cell layouts and the analytics on them."""

from __future__ import annotations

from rillet.operators import stocks

# Made-up price lines: quoting, a repeated day, a short row, a header and a blank line.
LINES = [
    ("/f/a.csv", 1, "AAA,20100104,10.50,11,10.25,10.75,1200"),
    ("/f/a.csv", 2, '"BB.X",20100104,1,2,0.5,1.5,10'),
    ("/f/a.csv", 3, "AAA,20100105,10.75,12,10.5,11.5,1300"),
    ("/f/a.csv", 4, "AAA,20100104,10.50,11,10.25,10.80,1200"),
    ("/f/a.csv", 5, "AAA,20100106,1,2"),
    ("/f/a.csv", 6, "ticker,date,open,high,low,close,volume"),
    ("/f/a.csv", 7, ""),
    ("/f/b.csv", 1, "AAA,20100201,12,13,11,12.5,500"),
]


def _read(spark):
    return stocks.read_eod(spark.createDataFrame(LINES, "file_name string, line_no long, value string"))


def test_rejects(spark):
    got = {r.line_no: r.reason for r in stocks.rejects(_read(spark)).collect()}
    assert got == {5: "field_count", 6: "bad_date", 7: "blank"}


def test_thin_and_wide_hold_the_same_values(spark):
    days = stocks.winning_days(_read(spark))
    thin = {(r.row_key, r.qualifier): r.value for r in stocks.thin_cells(days).collect()}
    wide = {(r.row_key, r.qualifier): r.value for r in stocks.wide_cells(days).collect()}
    assert thin[("20100104:AAA", "cp")] == "10.80" and thin[("20100104:AAA", "op")] == "10.50"
    assert thin[("20100104:BB.X", "v")] == "10"
    assert wide[("201001,AAA", "20100104,cp")] == "10.80"
    assert sorted(thin.values()) == sorted(wide.values()) and len(thin) == 4 * 5


def test_monthly_and_daily(spark):
    prices = stocks.daily_prices(stocks.winning_days(_read(spark)))
    monthly = {(r.ticker, r.month): r for r in stocks.monthly_summary(prices).collect()}
    jan = monthly[("AAA", "201001")]
    assert (jan.first_date, jan.last_date, float(jan.open), float(jan.close), jan.volume, jan.trading_days) == (
        "20100104", "20100105", 10.5, 11.5, 2500, 2)
    change = {(r.ticker, r.trade_date): r for r in stocks.daily_change(prices).collect()}
    assert change[("AAA", "20100104")].prev_close is None
    assert abs(change[("AAA", "20100201")].pct_change - (12.5 - 11.5) / 11.5) < 1e-12
    ma = {(r.ticker, r.trade_date): (r.ma20, r.n_days) for r in stocks.moving_average(prices, 2).collect()}
    assert ma[("AAA", "20100201")] == ((11.5 + 12.5) / 2, 2)


def test_correlated_stocks_in_blocks_match_brute_force(spark, monkeypatch):
    import random
    import statistics

    draw = random.Random(4)
    days = [f"2020{m:02}{d:02}" for m in range(1, 4) for d in range(1, 29)]
    market = {d: draw.gauss(0, 0.01) for d in days}
    series = {f"T{i}": {d: market[d] * (i % 3 - 1) + draw.gauss(0, 0.01) for d in days if draw.random() < 0.9} for i in range(12)}
    series |= {"COPY": series["T2"], "FLAT": dict.fromkeys(days, 0.25), "SHORT": {d: market[d] for d in days[:59]}}
    # Changes only on a day that T0 doesn't have.
    series["ONCE"] = dict.fromkeys(series["T0"], 0.1) | {next(d for d in days if d not in series["T0"]): 5.0}
    expected = {}
    for a, own in series.items():
        found = []
        for b, other in series.items():
            common = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in common], [other[d] for d in common]
            if a != b and len(common) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 12), b, len(common)))
        expected |= {(a, rank): (b, n, -r) for rank, (r, b, n) in enumerate(sorted(found)[:5], 1)}
    rows = [(t, d, v) for t, s in series.items() for d, v in s.items()] + [("T1", "20210101", None)]
    changes = spark.createDataFrame(rows, "ticker string, trade_date string, pct_change double")
    for size in (4, 512):
        monkeypatch.setattr(stocks, "BLOCK_TICKERS", size)
        result = stocks.correlated(changes)
        got = {(r.ticker, r["rank"]): (r.other_ticker, r.days, round(r.correlation, 12)) for r in result.collect()}
        assert got.keys() == expected.keys()
        for key, (other, n, r) in expected.items():
            assert got[key][:2] == (other, n) and abs(got[key][2] - r) < 1e-11
        assert "Join" not in result._jdf.queryExecution().executedPlan().toString()  # no row for each pair and day
