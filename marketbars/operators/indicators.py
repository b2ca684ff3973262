"""Technical indicators over each symbol's bar series.

The series of a symbol is its bars with a non-null ``Date`` and ``Close``,
one per date, ordered by date.  Exact repeated rows count once; a
(Symbol, Date) that still has conflicting rows is ambiguous and left out.
Windows count bars of the series, not days, and include the current bar.

Plan: one aggregation on (Symbol, Date) removes repeats (map-side first, so a
symbol with very many repeated rows ships one row per version and task), then
one shuffle by Symbol feeds both the JVM windows (lag, moving sums) and the
pass for the recursive indicators, which streams the already partitioned and
sorted series in Arrow batches.  A task holds one batch and the series it
ends with; a series has at most one row per trading day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.schema import INDICATOR_TABLE, PROCESSED
from marketbars.session import ship_by_value

EMA_PERIOD = 20
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
RSI_PERIOD = 14
ATR_PERIOD = 14
VOLUME_PERIOD = 20
SMA_PERIODS = (9, 44, 200)
#: Least relative change of a restated previous close that marks a share split.
SPLIT_CHANGE = 0.15


def _bars_by_day(history: DataFrame, rest: list[str]) -> DataFrame:
    """One row per (Symbol, Date) with ``rest`` and ``_alike``, which tells whether all its rows are equal.

    Rows are compared by a 64-bit hash of all their columns, nulls marked, so
    that only the columns a job uses travel with it.
    """
    keyed = history.filter(F.col("Symbol").isNotNull() & F.col("Date").isNotNull())
    hashed = keyed.withColumn("_hash", F.xxhash64(*rest, *[F.col(c).isNull() for c in rest]))
    return hashed.groupBy("Symbol", "Date").agg(
        *[F.min(c).alias(c) for c in rest], (F.min("_hash") == F.max("_hash")).alias("_alike"))


def ambiguous_pairs(history: DataFrame, columns: list[str] = PROCESSED) -> DataFrame:
    """(Symbol, Date) pairs with conflicting rows, left out of every series."""
    rest = [c for c in columns if c not in ("Symbol", "Date")]
    return _bars_by_day(history, rest).filter(~F.col("_alike")).select("Symbol", "Date")


def series_bars(history: DataFrame, columns: list[str] = PROCESSED) -> DataFrame:
    """One row per unambiguous (Symbol, Date), with every stored column."""
    rest = [c for c in columns if c not in ("Symbol", "Date")]
    return _bars_by_day(history, rest).filter("_alike").select("Symbol", "Date", *rest)


def split_adjusted(series: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prices and volumes of each bar in terms of the symbol's latest shares.

    The exchange restates the previous close after a share split, so a bar
    whose PrevClose lies more than 15% off the close of the bar before it
    marks a split.  Earlier prices are multiplied by the ratio of the two, and
    volumes divided by it.  ``series`` has one row per (Symbol, Date), each
    with a Close; its columns named in ``keep`` stay as they are.
    """
    newest_first = Window.partitionBy("Symbol").orderBy(F.col("Date").desc())
    stated, stored = F.col("PrevClose"), F.lead("Close").over(newest_first)
    ratio = F.when((stated > 0) & (stored > 0), stated / stored)
    split = F.when((ratio < 1 - SPLIT_CHANGE) | (ratio > 1 + SPLIT_CHANGE), ratio).otherwise(F.lit(1.0))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("_split").over(later), F.lit(1.0))
    return series.withColumn("_split", split).withColumn("AdjFactor", factor).select(
        "Symbol", "Date", "Close", "AdjFactor",
        *[(F.col(c) * F.col("AdjFactor")).alias(f"Adj{c}") for c in ("Open", "High", "Low", "Close")],
        F.try_divide(F.col("Volume").cast("double"), F.col("AdjFactor")).alias("AdjVolume"), *keep,
    )


def _series_window() -> WindowSpec:
    """Each symbol's bars by date; those with a close, which make up the series, apart from those without."""
    return Window.partitionBy("Symbol", "_InSeries").orderBy("Date")


def with_window_indicators(series: DataFrame) -> DataFrame:
    """LagClose, simple moving averages, 20-bar average volume and volume ratio,
    plus the true range used by ATR.

    A moving sum over the last n bars is the running sum now minus the
    running sum n bars back.  Running sums and lags cost O(1) per row, where
    a sliding frame would re-add its n values on every row; on whole
    hundredths (prices) and whole shares (volumes) the difference is exact.
    Bars outside the series (``_InSeries``) get none of them.
    """
    w = _series_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    cents = F.round(F.col("Close") * F.lit(100)).cast("bigint")
    staged = series.select(
        "*",
        F.row_number().over(w).alias("_n"),
        F.lag("Close").over(w).alias("LagClose"),
        F.sum(cents).over(running).alias("_cents"),
        F.coalesce(F.sum("Volume").over(running), F.lit(0)).alias("_vol"),
        F.count("Volume").over(running).alias("_nvol"),
    )

    def back(c: str, n: int) -> Column:
        return F.coalesce(F.lag(c, n).over(w), F.lit(0))

    smas = [
        F.when(F.col("_n") >= n, (F.col("_cents") - back("_cents", n)) / F.lit(100.0 * n)).alias(f"Sma{n}")
        for n in SMA_PERIODS
    ]
    full_volume = F.col("_InSeries") & (F.col("_n") >= VOLUME_PERIOD) & (F.col("_nvol") - back("_nvol", VOLUME_PERIOD) == VOLUME_PERIOD)
    avg_volume = F.when(full_volume, (F.col("_vol") - back("_vol", VOLUME_PERIOD)) / F.lit(float(VOLUME_PERIOD)))
    out = staged.select("*", *smas, avg_volume.alias("AvgVolume20")).drop("_n", "_cents", "_vol", "_nvol")
    hi, lo, lag = F.col("High"), F.col("Low"), F.col("LagClose")
    tr = F.when(
        hi.isNull() | lo.isNull(), F.lit(None).cast("double")
    ).when(
        lag.isNull(), hi - lo
    ).otherwise(F.greatest(hi - lo, F.abs(hi - lag), F.abs(lo - lag)))
    ratio = F.try_divide(F.col("Volume").cast("double"), F.nullif(F.col("AvgVolume20"), F.lit(0.0)))
    return out.withColumn("TrueRange", tr).withColumn("VolumeRatio20", ratio)


def _align(codes: np.ndarray, steps: np.ndarray, values: np.ndarray, n_series: int, length: int) -> np.ndarray:
    """Values laid out as one row per series and one column per bar (NaN padding)."""
    grid = np.full((n_series, length), np.nan)
    grid[codes, steps] = values
    return grid


def _ema_grid(x: np.ndarray, alpha: float, before: np.ndarray) -> np.ndarray:
    """Row-wise e[t] = (1 - alpha) * e[t-1] + alpha * x[t], continuing from ``before``, or starting at x[0] where that is NaN."""
    out = np.empty_like(x)
    keep = 1.0 - alpha
    out[:, 0] = np.where(np.isnan(before), x[:, 0], keep * before + alpha * x[:, 0])
    for t in range(1, x.shape[1]):
        out[:, t] = keep * out[:, t - 1] + alpha * x[:, t]
    return out


def _wilder_grid(x: np.ndarray, n: int, start: int, before: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Row-wise Wilder smoothing: (n-1)/n of the previous value plus 1/n of the new one.

    Rows that go on continue from ``before``; the others begin at column
    start+n-1 with the mean of x[start:start+n].  A NaN input makes that value
    and every later one NaN.
    """
    out = np.empty_like(x)
    last = np.where(goes_on, before, np.nan)
    for t in range(x.shape[1]):
        last = ((n - 1) * last + x[:, t]) / n
        if t == start + n - 1:
            last = np.where(goes_on, last, x[:, start:t + 1].mean(axis=1))
        out[:, t] = last
    return out


def whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by Symbol so that no series is cut.

    The series at the end of a batch may go on in the next one, so it is held
    back until another symbol follows or the batches end.
    """
    held = None
    for pdf in batches:
        if pdf.empty:
            continue
        if held is not None:
            pdf = pd.concat([held, pdf], ignore_index=True)
        start = int((pdf["Symbol"] == pdf["Symbol"].iloc[-1]).to_numpy().argmax())
        if start:
            yield pdf.iloc[:start].reset_index(drop=True)
        held = pdf.iloc[start:]
    if held is not None:
        yield held.reset_index(drop=True)


def recursive_indicators(pdf: pd.DataFrame, wanted: list[str]) -> pd.DataFrame:
    """Add the ``wanted`` of EMA 20, MACD 12/26/9, RSI 14, ATR 14 and the values they continue from.

    The frame holds whole series of one or more symbols, sorted by Symbol and
    Date.  They are laid side by side, one row per symbol and one column per
    bar, so each recursion is a loop over bar positions with vector
    arithmetic across symbols.  Series that continue from a saved state
    (``_GoesOn``) start after their old bars, and bars outside the series
    (``_InSeries`` is false) get no values.
    """
    if "_InSeries" in pdf and not pdf["_InSeries"].all():
        inside = pdf["_InSeries"].to_numpy(dtype=bool)
        found = recursive_indicators(pdf[inside].reset_index(drop=True), wanted)
        return pd.concat([found, pdf[~inside].assign(**{c: np.nan for c in wanted})], ignore_index=True)
    if "_GoesOn" in pdf:
        pdf = pdf[~(pdf["_Old"] & pdf["_GoesOn"])].reset_index(drop=True)
    if pdf.empty:
        return pdf.assign(**{c: np.zeros(0) for c in wanted})
    sym = pdf["Symbol"].to_numpy()
    first_row = np.flatnonzero(np.r_[True, sym[1:] != sym[:-1]])
    codes = np.repeat(np.arange(len(first_row)), np.diff(np.r_[first_row, len(sym)]))
    steps = np.arange(len(pdf)) - first_row[codes]
    shape = len(first_row), int(steps.max()) + 1
    goes_on = pdf["_GoesOn"].to_numpy(dtype=bool)[first_row] if "_GoesOn" in pdf else np.zeros(shape[0], bool)

    def before(name: str) -> np.ndarray:
        if not goes_on.any():
            return np.full(shape[0], np.nan)
        return np.where(goes_on, pdf[f"_{name}"].to_numpy(dtype="float64", na_value=np.nan)[first_row], np.nan)

    close = _align(codes, steps, pdf["Close"].to_numpy(dtype="float64"), *shape)
    found = {}
    if "Ema20" in wanted:
        found["Ema20"] = _ema_grid(close, 2.0 / (EMA_PERIOD + 1), before("Ema20"))
    if {"MacdLine", "MacdSignal", "MacdHist"} & set(wanted):
        fast = _ema_grid(close, 2.0 / (MACD_FAST + 1), before("EmaFast"))
        slow = _ema_grid(close, 2.0 / (MACD_SLOW + 1), before("EmaSlow"))
        signal = _ema_grid(fast - slow, 2.0 / (MACD_SIGNAL + 1), before("MacdSignal"))
        found |= {"EmaFast": fast, "EmaSlow": slow, "MacdLine": fast - slow, "MacdSignal": signal, "MacdHist": fast - slow - signal}
    if "Rsi14" in wanted:
        change = np.diff(close, axis=1, prepend=before("Close")[:, None])
        gain = _wilder_grid(np.where(change > 0, change, 0.0), RSI_PERIOD, 1, before("AvgGain"), goes_on)
        loss = _wilder_grid(np.where(change < 0, -change, 0.0), RSI_PERIOD, 1, before("AvgLoss"), goes_on)
        with np.errstate(invalid="ignore", divide="ignore"):
            found |= {"AvgGain": gain, "AvgLoss": loss, "Rsi14": np.where(gain + loss > 0, 100.0 * gain / (gain + loss), np.nan)}
    if "Atr14" in wanted:
        tr = _align(codes, steps, pdf["TrueRange"].to_numpy(dtype="float64", na_value=np.nan), *shape)
        found["Atr14"] = _wilder_grid(tr, ATR_PERIOD, 0, before("Atr14"), goes_on)
    return pdf.assign(**{c: found[c][codes, steps] for c in wanted})


RECURSIVE = ["Ema20", "MacdLine", "MacdSignal", "MacdHist", "Rsi14", "Atr14"]
#: Values that the recursive indicators continue from, beside the last close.
CARRIED = ["Ema20", "EmaFast", "EmaSlow", "MacdSignal", "AvgGain", "AvgLoss", "Atr14"]
_BAR = ["Date", "Close", "Volume", "High", "Low"]
#: How many bars the longest moving average looks at.
LOOK_BACK = max(SMA_PERIODS)


def quarter_of(date: Column) -> Column:
    """The quarter of a date, such as 2024Q3; quarters sort as text."""
    return F.concat(F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string"))


def indicator_rows(bars: DataFrame, wanted: list[str] | None = None, states: DataFrame | None = None,
                   tail: DataFrame | None = None, carry: bool = False, keep: tuple[str, ...] = (),
                   ahead: tuple[str, ...] = ()) -> DataFrame:
    """The ``wanted`` indicators (all by default) for each unambiguous bar (``series_bars`` output).

    Bars with a null Close are outside the series: they get null indicators
    and do not break any recursion.  Only what is asked for is computed;
    window indicators alone need no Python.

    With ``states`` (one row per symbol) and ``tail``, the bars that its moving
    averages look back on, ``bars`` holds only later bars, which continue the
    series from there.  With ``carry`` the result also has High, Low and, on
    each series' last bar of a quarter, what such a state consists of.

    Without ``states``, columns of ``bars`` named in ``keep`` stay, and for those
    in ``ahead`` the value at the next bar of the series is added as ``Next<name>``.
    """
    names = [c for c in INDICATOR_TABLE[4:] if wanted is None or c in wanted]
    recursive = [c for c in names if c in RECURSIVE]
    carried = [c for c in CARRIED if carry and c not in names]
    # Bars outside the series travel along, so that the history is read and shuffled once.
    more = [c for c in dict.fromkeys([*keep, *ahead]) if c not in _BAR]
    series = bars.select("Symbol", *_BAR, *more, F.col("Close").isNotNull().alias("_InSeries"))
    held = []
    if states is None:
        # The windows and the recursions both use this one shuffle.
        series = series.repartition("Symbol")
    else:
        old = tail.select("Symbol", *_BAR, F.lit(True).alias("_InSeries"), F.lit(True).alias("_Old"))
        # A series that the tail holds whole is worked out from its first bar again.
        known = states.select("Symbol", (F.col("Bars") > LOOK_BACK).alias("_GoesOn"), *[F.col(c).alias(f"_{c}") for c in ["Bars", "Close", *CARRIED]])
        series = series.withColumn("_Old", F.lit(False)).unionByName(old).join(known, "Symbol", "left")
        series = series.withColumn("_GoesOn", F.coalesce("_GoesOn", F.lit(False)))
        held = ["_Old", *[c for c in known.columns if c not in ("Symbol", "_Bars")]]
    found = with_window_indicators(series)
    if carry:
        found = _with_quarter_ends(found)
    following = [F.lead(c).over(_series_window()).alias(f"Next{c}") for c in ahead]
    found = found.select(
        "Symbol", "Date", "Close", "Volume", "_InSeries", *[c for c in names if c not in recursive], *held, *keep, *following,
        *(["High", "Low", "Bars", "TailFrom"] if carry else []), *(["TrueRange"] if "Atr14" in recursive else []))
    if recursive:
        added = [*recursive, *carried]

        def add_recursive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in whole_series(batches):
                yield recursive_indicators(pdf, added)

        ship_by_value(__name__)
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields]
        found = found.sortWithinPartitions("Symbol", "_InSeries", "Date").mapInPandas(
            add_recursive, ", ".join(fields + [f"`{c}` double" for c in added]))
    if states is not None:
        found = found.filter(~F.col("_Old"))
    ends = [F.when(F.col("Bars").isNotNull(), F.col(c)).alias(c) for c in carried]
    return found.select("Symbol", "Date", "Close", "Volume", *names, *keep, *[f"Next{c}" for c in ahead], *(["High", "Low", "Bars", "TailFrom", *ends] if carry else []))


def _with_quarter_ends(series: DataFrame) -> DataFrame:
    """Add, on each series' last bar of a quarter, ``Bars`` so far and ``TailFrom``, the quarter that moving averages look back to."""
    w = _series_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    is_last = F.col("_InSeries") & ~quarter_of(F.lead("Date").over(w)).eqNullSafe(quarter_of(F.col("Date")))
    if "_Old" in series.columns:
        bars = F.coalesce("_Bars", F.lit(0)) + F.count(F.when(~F.col("_Old"), 1)).over(so_far)
    else:
        bars = F.count(F.lit(1)).over(so_far)
    back_to = F.coalesce(F.lag("Date", LOOK_BACK - 1).over(w), F.first("Date").over(so_far))
    return series.select("*", is_last.alias("_ends"), bars.cast("bigint").alias("_so_far"), back_to.alias("_back_to")).select(
        *series.columns, F.when(F.col("_ends"), F.col("_so_far")).alias("Bars"), F.when(F.col("_ends"), quarter_of(F.col("_back_to"))).alias("TailFrom"))
