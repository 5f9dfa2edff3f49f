"""Business rules as column expressions: regimes, option labels, encodings, sentiment.

``CASE`` branches apply in the order written; a comparison with NULL is not true,
so a NULL input falls through to the next branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import col_

# Market regime thresholds: VIX above 25 or a 10y-2y slope below -0.5 is Risk-Off,
# VIX below 15 is Risk-On, anything else Neutral.
RISK_OFF_VIX = 25.0
RISK_OFF_SLOPE = -0.5
RISK_ON_VIX = 15.0

# Gamma level thresholds (tested in this order): > 0.5 Extreme Long, > 0.1 Long,
# < -0.5 Extreme Short, < -0.1 Short, else Neutral.
GAMMA_EXTREME = 0.5
GAMMA_MILD = 0.1

# Gamma signal: gamma > 0.1 with put/call < 0.9 is Bullish; gamma < -0.1 with
# put/call > 1.1 is Bearish; else Neutral.
SIGNAL_GAMMA = 0.1
SIGNAL_BULL_RATIO = 0.9
SIGNAL_BEAR_RATIO = 1.1

# IV rank maps the mean call implied volatility linearly from [0.08, 0.40] to [0, 100].
IV_RANK_LOW = 0.08
IV_RANK_HIGH = 0.40

# Dollar-index proxy from the dollar fund's close: (close - 20) * 5 + 90.
DOLLAR_BASE_CLOSE = 20.0
DOLLAR_SCALE = 5.0
DOLLAR_OFFSET = 90.0

# Sentiment classes in the order of the model's logits.
SENTIMENT_CLASSES = ("Negative", "Neutral", "Positive")


def yield_curve_slope(two_year: str | Column, ten_year: str | Column) -> Column:
    """10-year minus 2-year yield; NULL if either is NULL."""
    return col_(ten_year) - col_(two_year)


def market_regime(vix: str | Column, slope: str | Column) -> Column:
    """Rule-based regime; the dollar index plays no part."""
    vix, slope = col_(vix), col_(slope)
    return (F.when(vix > RISK_OFF_VIX, "Risk-Off")
            .when(slope < RISK_OFF_SLOPE, "Risk-Off")
            .when(vix < RISK_ON_VIX, "Risk-On")
            .otherwise("Neutral"))


def regime_code(regime: str | Column) -> Column:
    """Risk-On 1, Neutral 0, anything else (NULL too) -1."""
    regime = col_(regime)
    return (F.when(regime == "Risk-On", 1).when(regime == "Neutral", 0)
            .otherwise(-1).cast("int"))


def signal_code(signal: str | Column) -> Column:
    """Bullish 1, Neutral 0, anything else (NULL too) -1."""
    signal = col_(signal)
    return (F.when(signal == "Bullish", 1).when(signal == "Neutral", 0)
            .otherwise(-1).cast("int"))


def gamma_level(gamma: str | Column) -> Column:
    g = col_(gamma)
    return (F.when(g > GAMMA_EXTREME, "Extreme Long")
            .when(g > GAMMA_MILD, "Long")
            .when(g < -GAMMA_EXTREME, "Extreme Short")
            .when(g < -GAMMA_MILD, "Short")
            .otherwise("Neutral"))


def gamma_signal(gamma: str | Column, put_call: str | Column) -> Column:
    g, r = col_(gamma), col_(put_call)
    return (F.when((g > SIGNAL_GAMMA) & (r < SIGNAL_BULL_RATIO), "Bullish")
            .when((g < -SIGNAL_GAMMA) & (r > SIGNAL_BEAR_RATIO), "Bearish")
            .otherwise("Neutral"))


def iv_rank(call_iv: str | Column) -> Column:
    """Linear map of [0.08, 0.40] to [0, 100], clamped; NULL stays NULL."""
    iv = col_(call_iv)
    scaled = (iv - IV_RANK_LOW) / (IV_RANK_HIGH - IV_RANK_LOW) * 100.0
    return (F.when(iv.isNull(), F.lit(None).cast("double"))
            .when(iv < IV_RANK_LOW, F.lit(0.0))
            .when(iv > IV_RANK_HIGH, F.lit(100.0))
            .otherwise(scaled))


def dollar_index(close: str | Column) -> Column:
    return (col_(close) - DOLLAR_BASE_CLOSE) * DOLLAR_SCALE + DOLLAR_OFFSET


def softmax3(logits: str | Column) -> tuple[Column, Column, Column]:
    """Overflow-free softmax of a 3-element logits array (negative, neutral, positive).

    The largest logit is subtracted before ``exp``.  Any NaN logit makes all
    three probabilities NULL.
    """
    arr = col_(logits)
    l0, l1, l2 = arr.getItem(0), arr.getItem(1), arr.getItem(2)
    any_nan = F.isnan(l0) | F.isnan(l1) | F.isnan(l2)
    top = F.greatest(l0, l1, l2)
    e0, e1, e2 = F.exp(l0 - top), F.exp(l1 - top), F.exp(l2 - top)
    total = e0 + e1 + e2
    null = F.lit(None).cast("double")
    return tuple(F.when(any_nan, null).otherwise(e / total) for e in (e0, e1, e2))


def argmax_label(logits: str | Column) -> Column:
    """Name of the largest logit; on an exact tie the earlier class wins."""
    arr = col_(logits)
    l0, l1, l2 = arr.getItem(0), arr.getItem(1), arr.getItem(2)
    neg, neu, pos = SENTIMENT_CLASSES
    return (F.when((l0 >= l1) & (l0 >= l2), neg)
            .when(l1 >= l2, neu)
            .otherwise(pos))


def logits_usable(logits: str | Column) -> Column:
    """Non-null, three values, none of them NULL or NaN."""
    arr = col_(logits)
    return (arr.isNotNull() & (F.size(arr) == 3)
            & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x)))
