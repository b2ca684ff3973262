"""Comparing moving-average crossover rules on past prices.

A rule holds a stock while the mean close of its last ``Fast`` bars lies above
that of its last ``Slow`` bars.  Every rule is tried on every series in one
pass: series are shuffled once by symbol, a task works out all moving averages
of a batch of whole series and sends on only sums per rule, so the number of
rules adds neither rows nor shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.indicators import whole_series
from marketbars.session import ship_by_value

FAST = tuple(range(5, 21))
SLOW = tuple(range(32, 201, 12))
#: How far the fast mean must exceed the slow one, relative to it, to be more than rounding.
LEAST_LEAD = 1e-10
#: Least return, in percent, of a winning trade.
LEAST_WIN = 1e-6
_SUMS = ["Trades", "Winners", "ReturnSum", "HeldBars"]


def moving_means(values: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Mean of the last n values for each wanted n; the first n-1 places hold no meaningful value.

    Sums grow by one shifted addition per length, so a fall from very high to
    very low prices leaves no rounding error behind, as running sums would.
    """
    total, found = np.zeros(len(values)), {}
    for back in range(max(lengths)):
        total[back:] += values[:max(len(values) - back, 0)]
        if back + 1 in lengths:
            found[back + 1] = total / (back + 1)
    return found


def rule_sums(pdf: pd.DataFrame, fast: list[int], slow: list[int]) -> pd.DataFrame:
    """Trades, winners, summed returns and held bars of each rule over whole series sorted by Symbol and Date."""
    symbol = pdf["Symbol"].to_numpy()
    last = np.r_[symbol[1:] != symbol[:-1], True]
    first_row = np.r_[0, np.flatnonzero(last)[:-1] + 1]
    bars = np.arange(len(pdf)) - np.repeat(first_row, np.diff(np.r_[first_row, len(pdf)])) + 1
    returns = pdf["DailyReturnPct"].to_numpy(dtype="float64", na_value=0.0)
    growth = np.r_[1 + np.nan_to_num(returns[1:]) / 100, 1.0]  # from each bar to the next
    means = moving_means(pdf["AdjClose"].to_numpy(dtype="float64"), sorted({*fast, *slow}))
    rows = []
    for s in slow:
        for f in fast:
            # The last bar of a series is never held, so no trade runs into the next series.
            held = ~last & (bars >= max(f, s)) & (means[f] - means[s] > LEAST_LEAD * means[s])
            starts = np.flatnonzero(held & ~np.r_[False, held[:-1]])
            if len(starts):
                gains = 100 * (np.multiply.reduceat(np.where(held, growth, 1.0), starts) - 1)
                rows.append((f, s, len(starts), int((gains > LEAST_WIN).sum()), gains.sum(), int(held.sum())))
    return pd.DataFrame(rows, columns=["Fast", "Slow", *_SUMS])


def crossover_results(bars: DataFrame, fast: list[int] = FAST, slow: list[int] = SLOW) -> DataFrame:
    """How every pair of a ``fast`` and a ``slow`` average would have traded.

    ``bars`` has one row per (Symbol, Date) with AdjClose and DailyReturnPct.
    A trade is a longest run of bars on which the rule holds the stock; it
    earns the returns of the bars after them, null as 0.  One row per pair,
    also without trades: Trades, Winners, AvgReturnPct and AvgBars.
    """
    fast, slow = list(fast), list(slow)

    def try_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in whole_series(batches):
            yield rule_sums(pdf, fast, slow)

    ship_by_value(__name__)
    series = bars.select("Symbol", "Date", "AdjClose", "DailyReturnPct").repartition("Symbol").sortWithinPartitions("Symbol", "Date")
    sums = series.drop("Date").mapInPandas(try_rules, "Fast int, Slow int, Trades bigint, Winners bigint, ReturnSum double, HeldBars bigint")
    lengths = lambda values, name: F.explode(F.array(*[F.lit(v) for v in values])).alias(name)
    rules = bars.sparkSession.range(1).select(lengths(fast, "Fast")).select("Fast", lengths(slow, "Slow"))
    total = rules.join(sums.groupBy("Fast", "Slow").agg(*[F.sum(c).alias(c) for c in _SUMS]), ["Fast", "Slow"], "left")
    return total.select("Fast", "Slow", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("Trades", "Winners")],
                        (F.col("ReturnSum") / F.col("Trades")).alias("AvgReturnPct"), (F.col("HeldBars") / F.col("Trades")).alias("AvgBars"))
