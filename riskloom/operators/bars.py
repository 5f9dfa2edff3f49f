"""Daily bars from landed vendor quotes.

A (ticker, trade_date) may be pulled several times; the latest pull is the
vendor's current answer, ties going to the larger close.  The pick is a
``max(struct(...))`` aggregate led by the ordering key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import is_present, nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def _tie_close(close: Column) -> Column:
    """Close as a tie-break key: NULL and NaN rank lowest."""
    return F.coalesce(nan_to_null(close), F.lit(float("-inf")))


def latest_pull(quotes: DataFrame, keys=("ticker", "trade_date"),
                values=("open", "high", "low", "close", "volume")) -> DataFrame:
    """One row per key: the latest ``pulled_at``, ties to the largest close.

    Returns the key columns plus the ``values`` columns and pulled_at as landed
    (NaN untouched).  Only those columns are read: a struct inside an aggregate
    is opaque to column pruning, so callers name what they need.
    """
    carried = [c for c in values if c != "close"]
    pick = F.max(F.struct(
        F.col("pulled_at").alias("pulled_at"),
        _tie_close(F.col("close")).alias("tie"),
        F.col("close").alias("close"),
        *[F.col(c).alias(c) for c in carried],
    )).alias("w")
    return (quotes.groupBy(*keys).agg(pick)
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in (*values, "pulled_at")]))


def valid_bars(quotes: DataFrame) -> DataFrame:
    """Bars: quotes whose prices and volume are all present, latest valid pull per key.

    Columns: ticker, date, open, high, low, close (double), volume (bigint).
    """
    ok = is_present("volume")
    for c in PRICE_COLUMNS:
        ok = ok & is_present(c)
    # Hash by ticker before the pick: a key is pulled about once, so combining
    # map-side saves little, and the per-ticker windows and the smoothing pass
    # downstream then reuse this one shuffle.
    picked = latest_pull(quotes.where(ok).repartition("ticker"))
    return picked.select(
        "ticker", F.col("trade_date").alias("date"),
        *PRICE_COLUMNS, F.col("volume").cast("bigint").alias("volume"))


def single_series(quotes: DataFrame, ticker: str, value: str = "close") -> DataFrame:
    """(date, value) for one fixed ticker, latest pull per day among rows with a value.

    Used for index-like series (volatility index, dollar fund) where only the
    close matters and volume is ignored.
    """
    rows = quotes.where((F.col("ticker") == ticker) & is_present(value))
    picked = latest_pull(rows, keys=("trade_date",), values=(value,))
    return picked.select(F.col("trade_date").alias("date"), F.col(value).alias(value))


def by_ticker(order: str = "date") -> Window:
    """The per-ticker, date-ordered window every indicator uses."""
    return Window.partitionBy("ticker").orderBy(order)
