"""Stocks whose daily returns move together.

Every pair of stocks is compared.  Stocks are dealt into blocks, and each pair
of blocks is one group: its returns form a matrix with one row per stock and
one column per day, and matrix products give the sums behind all coefficients,
a few hundred stocks at a time.  A group sends on only the best peers of each
stock, so no table of all pairs ever exists.  Returns travel once per block, so
there are few blocks, and more only where a block would outgrow its task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.ranking import top_n_per_group
from marketbars.session import new_work_dir, ship_by_value

#: Stocks whose coefficients are worked out at once.
SLICE = 256
#: Blocks that keep a cluster busy, and the most cells (stocks by calendar days) of one of them.
BLOCKS, BLOCK_CELLS = 12, 8_000_000
#: Share of a stock's squared returns below which its variance on common days is worked out again from the returns.
_FINE = 1e-6


def _matrix(pdf: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns less each stock's mean, and which days it has; missing days hold 0."""
    values, known = np.zeros((len(pdf), len(days))), np.zeros((len(pdf), len(days)))
    for row, (at, returns) in enumerate(zip(pdf["Days"], pdf["Returns"])):
        places = np.searchsorted(days, at)
        values[row, places] = np.asarray(returns) - np.mean(returns)
        known[row, places] = 1.0
    return values, known


def _exact(x: np.ndarray, y: np.ndarray) -> float:
    """The coefficient of two short vectors, or NaN if either never changes."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and coefficients (NaN where there is none) of each row of ``a`` with each of ``b``.

    Both are returns and known days as ``_matrix`` gives them, over the same days.
    """
    (x, on_x), (y, on_y) = a, b
    n = on_x @ on_y.T
    sum_x, sum_y = x @ on_y.T, on_x @ y.T
    square_x, square_y = (x * x) @ on_y.T, on_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        var_x, var_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    # Where little but rounding is left of a variance, the returns themselves decide.
    for i, j in np.argwhere((n >= min_days) & ~((var_x > _FINE * square_x) & (var_y > _FINE * square_y))):
        common = (on_x[i] * on_y[j]) > 0
        found[i, j] = _exact(x[i, common], y[j, common])
    return n, np.where(n >= min_days, np.clip(found, -1.0, 1.0), np.nan)


class _Best:
    """The ``n`` best peers of each stock so far; peers are added by name, so the first of equals stays first."""

    def __init__(self, stocks: int, n: int) -> None:
        self.found, self.days, self.peers = np.full((stocks, n), np.nan), np.zeros((stocks, n)), np.zeros((stocks, n), np.int64)

    def add(self, rows: slice, peers: slice, days: np.ndarray, found: np.ndarray) -> None:
        n, among = self.found.shape[1], np.broadcast_to(np.arange(peers.start, peers.stop), found.shape)
        every = np.hstack([self.found[rows], found])
        at = np.argsort(-np.round(every, 9), axis=1, kind="stable")[:, :n]  # NaN comes last
        take = lambda old, new: np.take_along_axis(np.hstack([old[rows], new]), at, axis=1)
        self.days[rows], self.peers[rows] = take(self.days, days), take(self.peers, among)
        self.found[rows] = np.take_along_axis(every, at, axis=1)

    def rows(self, symbols: np.ndarray, peers: np.ndarray) -> pd.DataFrame:
        at, place = np.nonzero(~np.isnan(self.found))
        return pd.DataFrame({"Symbol": symbols[at], "Peer": peers[self.peers[at, place]],
                             "Days": self.days[at, place].astype("int64"), "Correlation": self.found[at, place]})


def best_peers(a: pd.DataFrame, b: pd.DataFrame | None, n: int, min_days: int) -> pd.DataFrame:
    """The ``n`` best peers in ``b`` of each stock in ``a`` and the other way round, or within ``a`` without ``b``.

    Rows hold a Symbol, its Days, ascending, and the Returns on them.
    """
    same = b is None
    a = a.sort_values("Symbol")
    b = a if same else b.sort_values("Symbol")
    days = np.unique(np.concatenate([*a["Days"], *b["Days"]]))
    left = _matrix(a, days)
    right = left if same else _matrix(b, days)
    of_a = _Best(len(a), n)
    of_b = of_a if same else _Best(len(b), n)
    parts = lambda stocks: [slice(i, min(i + SLICE, len(stocks))) for i in range(0, len(stocks), SLICE)]
    for i in parts(a):
        for j in parts(b):
            if same and j.start < i.start:
                continue
            common, found = correlations((left[0][i], left[1][i]), (right[0][j], right[1][j]), min_days)
            if same and i == j:  # one value for both directions, and none for a stock with itself
                upper = np.triu(np.ones_like(found, dtype=bool), 1)
                of_a.add(i, j, common, np.where(upper, found, np.where(upper.T, found.T, np.nan)))
            else:
                of_a.add(i, j, common, found)
                of_b.add(j, i, common.T, found.T)
    left_names, right_names = a["Symbol"].to_numpy(), b["Symbol"].to_numpy()
    best = of_a.rows(left_names, right_names)
    return best if same else pd.concat([best, of_b.rows(right_names, left_names)])


def stocks_per_block(stocks: int, days: int) -> int:
    """Stocks of a block, so that a few blocks hold all unless the calendar of ``days`` is too long for that."""
    return max(SLICE, min(math.ceil(stocks / BLOCKS), BLOCK_CELLS // days))


def most_correlated(series: DataFrame, n: int = 10, min_days: int = 60, block: int | None = None) -> DataFrame:
    """For each Symbol the ``n`` others whose DailyReturnPct correlates most with its own.

    ``series`` has one row per (Symbol, Date).  Only days on which both stocks
    have a return count, and pairs with fewer than ``min_days`` of them, or on
    which a stock's return never changes, have no coefficient.  Ranks compare
    coefficients rounded to nine decimals, then names.  ``block`` is the number
    of stocks per block, by default as many as there is work and room for.
    """
    spark = series.sparkSession
    day = F.struct(F.unix_date("Date").alias("d"), F.col("DailyReturnPct").alias("r"))
    known = series.filter(F.col("DailyReturnPct").isNotNull()).groupBy("Symbol").agg(F.sort_array(F.collect_list(day)).alias("_days"))
    path = new_work_dir(spark, "returns")
    known.filter(F.size("_days") >= min_days).select("Symbol", F.col("_days.d").alias("Days"), F.col("_days.r").alias("Returns")).write.parquet(path)
    stocks = spark.read.parquet(path)
    count, days = stocks.agg(F.count(F.lit(1)), F.max(F.array_max("Days")) - F.min(F.array_min("Days")) + 1).first()
    blocks = max(1, math.ceil(count / (block or stocks_per_block(count, days or 1))))
    own, other = F.col("Block"), F.col("Other")
    paired = stocks.withColumn("Block", F.pmod(F.xxhash64("Symbol"), F.lit(blocks)).cast("int")).withColumn(
        "Other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        low = pdf["Block"] == pdf["Low"]
        a, b = pdf[low], pdf[~low]
        if pdf["Low"].iloc[0] == pdf["High"].iloc[0]:
            return best_peers(a, None, n, min_days)
        if a.empty or b.empty:
            return pd.DataFrame({"Symbol": [], "Peer": [], "Days": [], "Correlation": []})
        return best_peers(a, b, n, min_days)

    ship_by_value(__name__)
    groups = paired.select("Symbol", "Days", "Returns", "Block", F.least(own, other).alias("Low"), F.greatest(own, other).alias("High"))
    best = groups.groupBy("Low", "High").applyInPandas(compare, "Symbol string, Peer string, Days bigint, Correlation double")
    ranked = top_n_per_group(best, ["Symbol"], [F.round("Correlation", 9).desc(), F.col("Peer")], n, "Rank")
    return ranked.select("Symbol", "Rank", "Peer", "Days", "Correlation")
