"""Indicators: the worked 40-bar example, plain loops, and ticker independence."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import indicators as ind
from riskloom.plans import indicators as plans

# Expected values of the 40-bar example (row numbers from 1): first shown value and row 40.
EXAMPLE = {
    "rsi_14": (14, 55.127131, 58.163805),
    "macd": (26, 3.436063, 3.695543),
    "macd_signal": (34, 3.318422, 3.445586),
    "macd_diff": (34, -0.345503, 0.249957),
    "bb_high": (20, 118.345401, 128.820738),
    "bb_mid": (20, 109.650000, 119.950000),
    "bb_low": (20, 100.954599, 111.079262),
    "bb_position": (20, 0.548876, 0.981922),
    "atr": (14, 6.107143, 6.634966),
    "volatility_20d": (21, 0.051303, 0.047142),
    "returns_1d": (2, 0.075000, 0.061983),
    "returns_5d": (6, 0.045000, 0.036290),
}


def example_bars(spark, ticker="T", n=40):
    rows = []
    for i in range(n):
        c = 100 + (7 * i % 11) + i / 2
        rows.append((ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c + 1 + (i % 3), c - 1 - (i % 2)))
    return spark.createDataFrame(rows, "ticker string, date date, close double, high double, low double")


def test_worked_example(spark):
    out = ind.technical_indicators(example_bars(spark)).orderBy("date").toPandas()
    for col, (first, first_value, last_value) in EXAMPLE.items():
        values = out[col].tolist()
        for k in range(first - 1):
            if col == "atr":
                assert values[k] == 0.0
            else:
                assert values[k] is None or math.isnan(values[k]), (col, k)
        assert values[first - 1] == pytest.approx(first_value, abs=1e-6), col
        assert values[39] == pytest.approx(last_value, abs=1e-6), col


def test_short_ticker_has_no_atr(spark):
    out = ind.smoothed_indicators(example_bars(spark, n=13)).toPandas()
    assert out["atr"].isna().all()
    assert out["rsi_14"].isna().all()


def _ema_loop(xs, alpha):
    out, e = [], None
    for x in xs:
        if x is None:
            out.append(None)
            continue
        e = x if e is None else (1 - alpha) * e + alpha * x
        out.append(e)
    return out


def _plain_loops(closes, highs, lows):
    n = len(closes)
    gains = [0.0] + [max(closes[i] - closes[i - 1], 0.0) for i in range(1, n)]
    losses = [0.0] + [max(closes[i - 1] - closes[i], 0.0) for i in range(1, n)]
    up, down = _ema_loop(gains, 1 / 14), _ema_loop(losses, 1 / 14)
    rsi = [None if i < 13 else (100.0 if down[i] == 0 else 100 - 100 / (1 + up[i] / down[i]))
           for i in range(n)]
    fast, slow = _ema_loop(closes, 2 / 13), _ema_loop(closes, 2 / 27)
    macd = [None if i < 25 else fast[i] - slow[i] for i in range(n)]
    signal = _ema_loop(macd, 2 / 10)
    signal = [None if i < 33 else signal[i] for i in range(n)]
    tr = [highs[0] - lows[0]] + [max(highs[i] - lows[i], abs(highs[i] - closes[i - 1]),
                                     abs(lows[i] - closes[i - 1])) for i in range(1, n)]
    if n < 14:
        atr = [None] * n
    else:
        atr = [0.0] * 13 + [sum(tr[:14]) / 14]
        for i in range(14, n):
            atr.append((13 * atr[-1] + tr[i]) / 14)
    return rsi, macd, signal, atr


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_smoothers_match_plain_loops(spark, small_dir):
    bars = plans.load_bars(spark, small_dir)
    got = ind.smoothed_indicators(bars).toPandas()
    ref_bars = bars.toPandas().sort_values(["ticker", "date"])
    checked = 0
    for ticker, g in ref_bars.groupby("ticker"):
        rsi, macd, signal, atr = _plain_loops(g.close.tolist(), g.high.tolist(), g.low.tolist())
        mine = got[got.ticker == ticker].sort_values("date")
        assert len(mine) == len(g)
        for col, ref in (("rsi_14", rsi), ("macd", macd), ("macd_signal", signal), ("atr", atr)):
            for a, b in zip(ref, mine[col].tolist()):
                assert _close(a, b), (ticker, col, a, b)
                checked += 1
    assert checked > 1000


def test_tickers_are_independent(spark, small_dir):
    bars = plans.load_bars(spark, small_dir)
    tickers = [r.ticker for r in bars.select("ticker").distinct().collect()]
    one = tickers[0]
    alone = ind.technical_indicators(bars.where(F.col("ticker") == one)).toPandas()
    together = ind.technical_indicators(bars.repartition(7)).where(F.col("ticker") == one).toPandas()
    a = alone.sort_values("date").reset_index(drop=True)
    b = together.sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)


def test_var_label_boundary(spark):
    rows = [("T", dt.date(2024, 1, 1), 100.0), ("T", dt.date(2024, 1, 2), 100.0),
            ("T", dt.date(2024, 1, 3), 102.0), ("T", dt.date(2024, 1, 4), 99.96)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = ind.var_label(ind.with_returns(bars)).orderBy("date").toPandas()
    # +2% then -2%: both give the same label; the last bar has no next bar.
    assert out["var_95"].round(6).tolist() == [0.0, -0.522271, -0.522271]
    assert len(out) == 3


def test_zero_close_gives_null_return(spark):
    rows = [("T", dt.date(2024, 1, d), c) for d, c in ((1, 10.0), (2, 0.0), (3, 5.0))]
    out = ind.with_returns(spark.createDataFrame(rows, "ticker string, date date, close double"))
    got = [r.returns_1d for r in out.orderBy("date").collect()]
    assert got[0] is None and got[1] == -1.0 and got[2] is None
