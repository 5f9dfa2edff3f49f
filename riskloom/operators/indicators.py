"""Technical indicators over daily bars, all tickers in one plan.

Frames count bars, not calendar days: row n is a ticker's n-th bar by date.

* Returns, Bollinger bands and rolling volatility are native window aggregates
  over ``Window.partitionBy('ticker').orderBy('date')``; they share one shuffle
  by ticker and one sort.
* RSI, MACD and ATR are recursive exponential smoothers.  An EMA is not a window
  aggregate, so they run as one ``groupBy('ticker').applyInArrow`` pass after
  the windows, reusing their hash partitioning by ticker.  A group is one ticker's
  deduplicated daily bars, at most one row per trading day (about 260 a year),
  so a group stays small however many tickers or pulls the input holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null
from riskloom.operators.bars import by_ticker

# Indicator periods (bars): RSI 14, MACD 12/26 with a 9-bar signal,
# Bollinger 20 bars at 2 population standard deviations, ATR 14, volatility 20.
RSI_PERIOD = 14
MACD_FAST = 12
MACD_SLOW = 26
MACD_SIGNAL = 9
BB_PERIOD = 20
BB_WIDTH = 2.0
ATR_PERIOD = 14
VOL_PERIOD = 20

# Next-day VaR label: |next return| * sqrt(252) annualises, 1.645 is the one-sided
# 95% normal quantile.
TRADING_DAYS = 252
VAR_Z = 1.645

INDICATOR_COLUMNS = (
    "rsi_14", "macd", "macd_signal", "macd_diff", "bb_high", "bb_mid", "bb_low",
    "bb_position", "atr", "volatility_20d", "returns_1d", "returns_5d",
)


def _series(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def with_returns(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Adds returns_1d and returns_5d: close over the close 1 and 5 bars back, minus 1.

    NULL on the first 1 / 5 bars and when the earlier close is 0.  ``keys`` name
    one series (a ticker, or a ticker and its source).
    """
    w = _series(keys)
    out = bars
    for k, name in ((1, "returns_1d"), (5, "returns_5d")):
        prev = F.lag("close", k).over(w)
        out = out.withColumn(name, F.when(prev != 0, F.col("close") / prev - 1.0))
    return out


def with_bollinger(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Adds bb_mid, bb_high, bb_low, bb_position over the current and previous 19 bars."""
    frame = _series(keys).rowsBetween(-(BB_PERIOD - 1), 0)
    full = F.count("close").over(frame) == BB_PERIOD
    mid = F.avg("close").over(frame)
    sd = F.stddev_pop("close").over(frame)
    out = (bars
           .withColumn("bb_mid", F.when(full, mid))
           .withColumn("_bb_sd", F.when(full, sd))
           .withColumn("bb_high", F.col("bb_mid") + BB_WIDTH * F.col("_bb_sd"))
           .withColumn("bb_low", F.col("bb_mid") - BB_WIDTH * F.col("_bb_sd")))
    width = F.col("bb_high") - F.col("bb_low")
    return (out.withColumn("bb_position",
                           F.when(width != 0, (F.col("close") - F.col("bb_low")) / width))
            .drop("_bb_sd"))


def with_volatility(bars_with_returns: DataFrame, keys=("ticker",)) -> DataFrame:
    """Adds volatility_20d: sample std of returns_1d when all 20 in the frame are present."""
    frame = _series(keys).rowsBetween(-(VOL_PERIOD - 1), 0)
    full = F.count("returns_1d").over(frame) == VOL_PERIOD
    return bars_with_returns.withColumn(
        "volatility_20d", F.when(full, F.stddev_samp("returns_1d").over(frame)))


def _ema(x: np.ndarray, alpha: float) -> np.ndarray:
    """e[first] = x[first], then e = (1 - alpha) * e + alpha * x; leading NaN stay NaN."""
    return pd.Series(x).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _smoothed(close: np.ndarray, high: np.ndarray, low: np.ndarray) -> dict[str, np.ndarray]:
    """The smoothed indicators of one series in date order, NaN where not defined."""
    n = len(close)
    nan = np.full(n, np.nan)

    # Wilder RSI: EMA(alpha = 1/14) of gains and losses, both 0 on the first bar.
    change = np.zeros(n)
    change[1:] = close[1:] - close[:-1]
    up = _ema(np.where(change > 0, change, 0.0), 1.0 / RSI_PERIOD)
    down = _ema(np.where(change < 0, -change, 0.0), 1.0 / RSI_PERIOD)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(down == 0, 100.0, 100.0 - 100.0 / (1.0 + up / down))
    rsi[: RSI_PERIOD - 1] = np.nan

    # MACD: EMA(2/13) - EMA(2/27) from bar 1, shown from bar 26; the signal
    # EMA(2/10) starts at bar 26's macd and is shown from bar 34.
    macd = (_ema(close, 2.0 / (MACD_FAST + 1)) - _ema(close, 2.0 / (MACD_SLOW + 1)))
    macd[: MACD_SLOW - 1] = np.nan
    signal = _ema(macd, 2.0 / (MACD_SIGNAL + 1)) if n >= MACD_SLOW else nan.copy()
    signal[: MACD_SLOW + MACD_SIGNAL - 2] = np.nan
    diff = macd - signal

    # ATR: bar 14 is the mean of the first 14 true ranges, then Wilder smoothing;
    # bars 1-13 are 0.0, and a ticker with fewer than 14 bars has no ATR at all.
    if n >= ATR_PERIOD:
        prev = np.concatenate(([np.nan], close[:-1]))
        tr = np.maximum.reduce([high - low, np.abs(high - prev), np.abs(low - prev)])
        tr[0] = high[0] - low[0]
        seeded = tr.copy()
        seeded[: ATR_PERIOD - 1] = np.nan
        seeded[ATR_PERIOD - 1] = tr[:ATR_PERIOD].mean()
        atr = _ema(seeded, 1.0 / ATR_PERIOD)
        atr[: ATR_PERIOD - 1] = 0.0
    else:
        atr = nan.copy()

    return {"rsi_14": rsi, "macd": macd, "macd_signal": signal, "macd_diff": diff, "atr": atr}


def _smooth_one_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
    return pdf.assign(**_smoothed(*(pdf[c].to_numpy(dtype="float64") for c in ("close", "high", "low"))))


def _smooth_series(rows: pa.Table) -> pa.Table:
    """The rows of one series by date with the smoothed columns; NaN becomes NULL in every number."""
    rows = rows.sort_by("date")
    numbers = {f.name: rows[f.name].to_numpy() for f in rows.schema if pa.types.is_floating(f.type)}
    numbers |= _smoothed(numbers["close"], numbers["high"], numbers["low"])
    others = {name: rows[name] for name in rows.column_names if name not in numbers}
    return pa.table(others | {name: pa.array(values, from_pandas=True) for name, values in numbers.items()})


SMOOTHED_COLUMNS = ("rsi_14", "macd", "macd_signal", "macd_diff", "atr")


def smoothed_indicators(bars: DataFrame, carry: tuple[str, ...] = (),
                        keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """rsi_14, macd, macd_signal, macd_diff and atr per bar, one pass per ticker.

    Input: ticker, date, close, high, low and the ``carry`` columns (double), which
    pass through unchanged.  Output: those columns plus the five smoothed ones,
    NULL (never NaN) where not defined.  The pass groups by the same ``ticker``
    column it receives, so input already partitioned by ticker is not reshuffled.
    """
    extra = [k for k in keys if k != "ticker"]
    cols = ["ticker", *extra, "date", "close", "high", "low", *carry]
    schema = ("ticker string, " + "".join(f"{k} string, " for k in extra)
              + "date date, close double, high double, low double, "
              + "".join(f"{c} double, " for c in carry)
              + ", ".join(f"{c} double" for c in SMOOTHED_COLUMNS))
    prices = {c: F.col(c).cast("double") for c in ("close", "high", "low", *carry)}
    out = bars.select(*cols).withColumns(prices).groupBy(*keys).applyInArrow(_smooth_series, schema)
    return out.select(*cols, *[nan_to_null(c).alias(c) for c in SMOOTHED_COLUMNS])


WINDOW_COLUMNS = ("returns_1d", "returns_5d", "bb_high", "bb_mid", "bb_low", "bb_position",
                  "volatility_20d")


def technical_indicators(bars: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """All twelve indicators per bar of each series named by ``keys``.

    The native windows run first, then the smoothing pass carries their columns
    through; both group by the series keys, so with bars already hashed by ticker
    the whole computation needs no further shuffle.
    """
    extra = [k for k in keys if k != "ticker"]
    windowed = bars.select("ticker", *extra, "date", "close", "high", "low")
    windowed = with_volatility(with_bollinger(with_returns(windowed, keys), keys), keys)
    out = smoothed_indicators(windowed, carry=WINDOW_COLUMNS, keys=keys)
    return out.select("ticker", *extra, "date", *INDICATOR_COLUMNS)


def var_label(bars_with_returns: DataFrame) -> DataFrame:
    """next_day_return, realized_vol and var_95 per bar whose next bar has a return.

    var_95 = -1.645 * |next return| * sqrt(252): an annualised absolute move scaled
    by the 95% normal quantile, kept under its historical name although it is not
    a loss quantile.
    """
    nxt = F.lead("returns_1d", 1).over(by_ticker())
    return (bars_with_returns
            .withColumn("next_day_return", nxt)
            .where(F.col("next_day_return").isNotNull())
            .withColumn("realized_vol", F.abs("next_day_return") * float(np.sqrt(TRADING_DAYS)))
            .withColumn("var_95", F.lit(-VAR_Z) * F.col("realized_vol")))


def revisions(stored: DataFrame, current: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Stored indicator rows that a later computation disagrees with.

    Compares the twelve indicators of keys present in both runs: an indicator
    differs when exactly one side is NULL, or both are present and their
    relative difference exceeds ``rel_tol``.  Keys only in ``current`` are new
    rows, not revisions.  Returns ticker, date, changed_columns and the stored
    and current RSI and ATR.
    """
    s = stored.select("ticker", "date", *[F.col(c).alias(f"s_{c}") for c in INDICATOR_COLUMNS])
    c = current.select("ticker", "date", *[F.col(x).alias(f"c_{x}") for x in INDICATOR_COLUMNS])
    both = s.join(c, ["ticker", "date"], "inner")
    flags = []
    for name in INDICATOR_COLUMNS:
        a, b = F.col(f"s_{name}"), F.col(f"c_{name}")
        scale = F.greatest(F.abs(a), F.abs(b))
        differs = (F.when(a.isNull() != b.isNull(), 1)
                   .when(a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(rel_tol) * scale), 1)
                   .otherwise(0))
        flags.append(differs)
    changed = sum(flags[1:], flags[0])
    return (both.withColumn("changed_columns", changed.cast("int"))
            .where(F.col("changed_columns") > 0)
            .select("ticker", "date", "changed_columns",
                    F.col("s_rsi_14").alias("stored_rsi_14"), F.col("c_rsi_14").alias("current_rsi_14"),
                    F.col("s_atr").alias("stored_atr"), F.col("c_atr").alias("current_atr")))
