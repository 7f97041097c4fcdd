"""Pearson's correlation of many series at once, each pair over the days that both have."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

DAYS_AT_ONCE = 1024


def best_in_blocks(table: pa.Table, k: int, least_days: int) -> pa.Table:
    """``ticker, other_ticker, days, correlation``: for each ticker of two blocks its ``k`` best in the other block.

    ``table`` has ``ticker, days, changes`` and ``block``, ``low``, ``high``. When low and high are one block,
    its tickers are compared with each other.
    """
    table = table.sort_by("ticker").combine_chunks()
    tickers = np.array(table["ticker"].to_pylist(), object)
    lengths = table["days"].combine_chunks().value_lengths().to_numpy()
    calendar, day = np.unique(table["days"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    whole = np.full((len(tickers), len(calendar)), np.nan)
    whole[np.repeat(np.arange(len(tickers)), lengths), day] = table["changes"].combine_chunks().flatten().to_numpy()
    low, high = (table["block"].to_numpy() == table[side][0].as_py() for side in ("low", "high"))
    days, correlation = correlations(whole[low], whole[high], least_days)
    same = table["low"][0] == table["high"][0]
    if same:  # both directions of a pair show one number
        upper = np.triu(np.ones(correlation.shape, bool), 1)
        correlation = np.where(upper, correlation, correlation.T)
        np.fill_diagonal(correlation, np.nan)
    found = [_best(tickers[low], tickers[high], days, correlation, k)]
    if not same:
        found.append(_best(tickers[high], tickers[low], days.T, correlation.T, k))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    kinds = {"ticker": pa.string(), "other_ticker": pa.string(), "days": pa.int64(), "correlation": pa.float64()}
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of ``a`` with every row of ``b``; NaN marks a missing day.

    The correlation is NaN for pairs with fewer common days, or with a series that never changes on them.
    """
    sums = np.zeros((6, len(a), len(b)))
    middle_a, middle_b = (np.nanmedian(x, axis=1, keepdims=True) if len(x) else x for x in (a, b))
    for at in range(0, a.shape[1], DAYS_AT_ONCE):
        x, y = a[:, at:at + DAYS_AT_ONCE] - middle_a, b[:, at:at + DAYS_AT_ONCE] - middle_b
        in_x, in_y = (~np.isnan(v) * 1.0 for v in (x, y))
        x, y = np.nan_to_num(x), np.nan_to_num(y)
        sums += [in_x @ in_y.T, x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T, x @ y.T]
    n, sx, sy, sxx, syy, sxy = sums
    vary_x, vary_y = n * sxx - sx * sx, n * syy - sy * sy
    enough = (n >= least_days) & (sxx > 0) & (syy > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.where(enough, (n * sxy - sx * sy) / np.sqrt(vary_x) / np.sqrt(vary_y), np.nan)
    # Where nearly all of a sum cancels out, the series may be constant on these days: look at the values.
    for i, j in np.argwhere(enough & ((vary_x < 1e-4 * n * sxx) | (vary_y < 1e-4 * n * syy))):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        x, y = a[i, common], b[j, common]
        if x.min() == x.max() or y.min() == y.max():
            found[i, j] = np.nan
            continue
        x, y = x - x.mean(), y - y.mean()
        found[i, j] = x @ y / np.sqrt(x @ x) / np.sqrt(y @ y)
    return n.astype(np.int64), np.clip(found, -1, 1)


def _best(tickers: np.ndarray, others: np.ndarray, days: np.ndarray, correlation: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest of each row; equal ones in the order of ``others``."""
    first = np.argsort(-np.round(correlation, 12), axis=1, kind="stable")[:, :k]  # NaN comes last
    rows = np.broadcast_to(np.arange(len(tickers))[:, None], first.shape)
    kept = ~np.isnan(correlation[rows, first])
    rows, first = rows[kept], first[kept]
    return tickers[rows], others[first], days[rows, first], correlation[rows, first]
