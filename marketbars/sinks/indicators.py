"""The indicator table: one row per bar, and what each series continues from.

``<table>/rows`` and ``<table>/states`` are partitioned by quarter.  A state
holds a series' running averages after its last bar of a quarter, and tells
from which quarter on the rows hold the bars that moving averages look back
on.  New bars continue from the newest state before them, so a load costs as
much as the quarters it touches, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.indicators import CARRIED, indicator_rows, quarter_of, series_bars
from marketbars.operators.joins import join_small
from marketbars.schema import INDICATOR_TABLE
from marketbars.session import new_work_dir


def _staged(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_quarter(rows: DataFrame) -> DataFrame:
    return rows.withColumn("Quarter", quarter_of(F.col("Date")))


def _write_states(rows: DataFrame, target: str) -> None:
    """Write the states found in stored ``rows``, whole quarters at a time; rows without a symbol mark quarters without states."""
    ends = rows.filter("Bars is not null or Symbol is null").select("Symbol", "Bars", "TailFrom", "Close", *CARRIED, "Quarter")
    # A few rows per symbol and quarter: one file per quarter is enough for most tables.
    ends.hint("rebalance", F.col("Quarter")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Quarter").parquet(f"{target}/states")


def write_indicator_table(history: DataFrame, target: str) -> None:
    """Compute all indicators of ``history`` and write them, with their states, as a new table."""
    # Whole series lie together already, so each task writes its part of every quarter.
    rows = _by_quarter(indicator_rows(series_bars(history), carry=True))
    rows.write.option("compression", "zstd").partitionBy("Quarter").parquet(f"{target}/rows")
    _write_states(history.sparkSession.read.schema(rows.schema).parquet(f"{target}/rows"), target)


def read_indicator_table(spark: SparkSession, target: str) -> DataFrame:
    """The indicator table in its published column order."""
    return spark.read.parquet(f"{target}/rows").filter(F.col("Symbol").isNotNull()).select(*INDICATOR_TABLE)


def _newest_states(spark: SparkSession, target: str, starts: DataFrame) -> DataFrame:
    """Each symbol's newest state before its first changed quarter."""
    stored = join_small(spark.read.parquet(f"{target}/states"), starts, "Symbol").filter("Quarter < _quarter")
    state = F.struct("Quarter", "Bars", "TailFrom", "Close", *CARRIED)
    return stored.groupBy("Symbol").agg(F.max_by(state, "Quarter").alias("_state")).select("Symbol", "_state.*")


def _tails(spark: SparkSession, target: str, states: DataFrame) -> DataFrame:
    """The stored bars that the moving averages of continued series look back on."""
    first, last = states.agg(F.min("TailFrom"), F.max("Quarter")).first()
    stored = spark.read.parquet(f"{target}/rows").filter(F.col("Quarter").between(F.lit(first), F.lit(last)) & F.col("Close").isNotNull())
    spans = states.select("Symbol", "TailFrom", F.col("Quarter").alias("_until"))
    bars = stored.select("Symbol", "Date", "Close", "Volume", "High", "Low", "Quarter")
    return join_small(bars, spans, "Symbol").filter("Quarter between TailFrom and _until")


def _replace(fresh: DataFrame, starts: DataFrame, first: str, target: str) -> None:
    """Replace the rows of ``starts``' symbols from their first changed quarter on.

    Quarters before ``first`` are not read.  A row without a symbol, which
    readers skip, marks every quarter read, so that one left without rows is
    replaced as well.  The new quarters take the place of the old ones once all
    are written, so they may be read meanwhile.
    """
    spark = fresh.sparkSession
    stored = spark.read.parquet(target).filter(F.col("Quarter") >= first)
    others = join_small(stored.filter("Symbol is not null"), starts, "Symbol", "left").filter("_quarter is null or Quarter < _quarter")
    marks = stored.select("Quarter").distinct()
    rows = others.select(*fresh.columns).unionByName(fresh).unionByName(marks.coalesce(1), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("Quarter").parquet(target))


def refresh_indicator_table(history: DataFrame, appended: DataFrame, target: str) -> DataFrame:
    """Bring the table up to date with ``appended`` rows, which ``history`` already holds.

    Only symbols with new rows are computed, from the state before the quarter
    of their earliest new date; older bars of ``history`` are not read.
    Returns the new rows of these symbols on and after that date, read from
    the table, so use them before the next refresh.  A refresh
    that was stopped is run again with the same rows.
    """
    spark = history.sparkSession
    starts = _staged(appended.filter("Date is not null and Symbol is not null").groupBy("Symbol").agg(F.min("Date").alias("_start"))
                     .withColumn("_quarter", quarter_of(F.col("_start"))), "changed-symbols")
    earliest, first = starts.agg(F.min(F.trunc("_start", "quarter")), F.min("_quarter")).first()
    if earliest is None:
        return read_indicator_table(spark, target).limit(0)
    states = _staged(_newest_states(spark, target, starts), "continued-states")
    bars = join_small(history.filter(F.col("Date") >= F.lit(earliest)), starts, "Symbol").filter(F.col("Date") >= F.trunc("_start", "quarter"))
    rows = _by_quarter(indicator_rows(series_bars(bars), states=states, tail=_tails(spark, target, states), carry=True))
    _replace(rows, starts.select("Symbol", "_quarter"), first, f"{target}/rows")
    table = spark.read.parquet(f"{target}/rows").filter(F.col("Quarter") >= first)
    _write_states(table, target)
    return join_small(table, starts, "Symbol").filter(F.col("Date") >= F.col("_start")).select(*INDICATOR_TABLE)
