"""Daily feature table: history unions, the four-way feature join, filling, label, split.

Everything is keyed by (ticker, date) or date.  Per-ticker steps (labels,
forward fill) are windows partitioned by ticker; the macro side is one row per
calendar day, so it is broadcast into the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.functions.columns import clamp, is_present
from riskloom.operators import indicators as ind
from riskloom.operators.bars import by_ticker, latest_pull

TECHNICAL_FEATURES = ("rsi_14", "macd", "macd_signal", "macd_diff", "bb_position", "atr",
                      "volatility_20d", "returns_1d", "returns_5d")
SENTIMENT_FEATURES = ("sentiment_score", "num_articles", "sentiment_confidence",
                      "bullish_articles", "bearish_articles")
MACRO_FEATURES = ("vix", "treasury_2y", "treasury_10y", "yield_curve_slope", "dollar_index",
                  "market_put_call_ratio", "market_regime_encoded")
OPTIONS_FEATURES = ("gamma_exposure", "iv_rank", "options_put_call_ratio", "put_skew",
                    "gamma_signal_encoded")
# The model's 26 features, in training order.  next_day_return and realized_vol are
# left out: the label is a constant times realized_vol, so they would leak it.
FEATURES = TECHNICAL_FEATURES + SENTIMENT_FEATURES + MACRO_FEATURES + OPTIONS_FEATURES

# Default clipping bounds for training features.
CLIP_LOW = -10.0
CLIP_HIGH = 10.0


def sourced_bars(quotes: DataFrame, price_history: DataFrame) -> DataFrame:
    """Bars of both sources, tagged 'table' (landed quotes) and 'history' (the export).

    Quotes follow the bar rules (all prices and volume present, latest valid pull
    per day, ties to the larger close); history rows need close, high and low, and
    the largest close wins among repeats of a day.  Both are hashed by ticker
    once, so the picks, the indicator windows and the smoothing pass of both
    sources share that shuffle.
    """
    ok = is_present("volume")
    for c in ("open", "high", "low", "close"):
        ok = ok & is_present(c)
    table = quotes.where(ok).select(
        "ticker", "trade_date", "open", "high", "low", "close", "volume", "pulled_at",
        F.lit("table").alias("source"))
    history = price_history.where(
        F.col("close").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
    ).select("ticker", F.col("date").alias("trade_date"), "open", "high", "low", "close",
             F.col("volume").cast("double").alias("volume"),
             F.lit(None).cast("timestamp").alias("pulled_at"), F.lit("history").alias("source"))
    both = table.unionByName(history).repartition("ticker")
    picked = latest_pull(both, keys=("ticker", "source", "trade_date"),
                         values=("open", "high", "low", "close"))
    return picked.select("ticker", "source", F.col("trade_date").alias("date"),
                         "open", "high", "low", "close")


def history_bars(price_history: DataFrame) -> DataFrame:
    """Exported history as bars: rows with close, high and low; largest close per key."""
    rows = price_history.where(F.col("close").isNotNull() & F.col("high").isNotNull()
                               & F.col("low").isNotNull()).repartition("ticker")
    pick = F.max(F.struct("close", "high", "low", "open", "volume")).alias("w")
    return rows.groupBy("ticker", "date").agg(pick).select(
        "ticker", "date", *[F.col(f"w.{c}").alias(c) for c in ("open", "high", "low", "close",
                                                               "volume")])


def prefer_first(sources: list[tuple[str, DataFrame]], keys: list[str],
                 value_cols: list[str]) -> DataFrame:
    """One row per key across sources; the whole row of the earliest-listed source wins.

    Adds ``source`` with the winning source's name.  A ``min`` over a struct led by
    the source rank, so the pick is a partial aggregate, not a sort.
    """
    tagged = None
    for rank, (name, df) in enumerate(sources):
        part = df.select(*keys, F.struct(F.lit(rank).alias("_rank"), F.lit(name).alias("source"),
                                         *[F.col(c) for c in value_cols]).alias("_row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return (tagged.groupBy(*keys).agg(F.min("_row").alias("_row"))
            .select(*keys, "_row.source", *[F.col(f"_row.{c}").alias(c) for c in value_cols]))


def _source_rank():
    return F.when(F.col("source") == "history", 0).otherwise(1)


def history_first(rows: DataFrame) -> DataFrame:
    """One row per (ticker, date) of ``technical_sources`` or of indicators by source, history winning."""
    row = F.min(F.struct(_source_rank().alias("_rank"), "source", *TECHNICAL_FEATURES)).alias("_row")
    return (rows.groupBy("ticker", "date").agg(row)
            .select("ticker", "date", "_row.source", *(F.col(f"_row.{c}").alias(c) for c in TECHNICAL_FEATURES)))


def technical_sources(history: DataFrame, table: DataFrame) -> DataFrame:
    """History and computed indicator rows with their ``source``; a (ticker, date) can be in both."""
    return (history.select("ticker", "date", F.lit("history").alias("source"), *TECHNICAL_FEATURES)
            .unionByName(table.select("ticker", "date", F.lit("table").alias("source"), *TECHNICAL_FEATURES)))


def technical_union(history: DataFrame, table: DataFrame) -> DataFrame:
    """History indicator rows over computed rows per (ticker, date), history winning.

    Both inputs carry ticker, date and the indicator columns.
    """
    return history_first(technical_sources(history, table))


def macro_union(history: DataFrame, table: DataFrame) -> DataFrame:
    """History macro rows over computed rows per date, history winning.

    Both inputs carry date, vix, treasury_2y, treasury_10y, yield_curve_slope,
    dollar_index, put_call_ratio and market_regime (history: rule-derived).
    """
    cols = ["vix", "treasury_2y", "treasury_10y", "yield_curve_slope", "dollar_index",
            "put_call_ratio", "market_regime"]
    out = prefer_first([("history", history.select("date", *cols)),
                        ("table", table.select("date", *cols))], ["date"], cols)
    return out.select("date", "source", "vix", "treasury_2y", "treasury_10y",
                      "yield_curve_slope", "dollar_index",
                      F.col("put_call_ratio").alias("market_put_call_ratio"),
                      rules.regime_code("market_regime").alias("market_regime_encoded"))


def join_features(technical: DataFrame, sentiment: DataFrame, macro: DataFrame,
                  options: DataFrame) -> DataFrame:
    """Sentiment, macro and options features beside the technical rows, one row per (ticker, date).

    ``technical`` has at most one row per ticker, date and source, and history wins; the other
    sides have one row per key.  Dates match exactly.  The sides are stacked, hashed by ticker
    alone and folded per day: a join on both keys would move the wide rows twice more, once for
    the join and once for the windows by ticker that follow.  ``macro`` has one row per calendar
    day, a size bounded by the calendar rather than the data, so it is broadcast.  Unmatched
    sides stay NULL, encodings included.
    """
    opts = options.select("ticker", "date", "gamma_exposure", "iv_rank",
                          F.col("put_call_ratio").alias("options_put_call_ratio"), "put_skew",
                          rules.signal_code("gamma_signal").alias("gamma_signal_encoded"))
    stacked = (technical.select("ticker", "date", _source_rank().alias("_rank"), *TECHNICAL_FEATURES)
               .unionByName(sentiment.select("ticker", "date", *SENTIMENT_FEATURES), allowMissingColumns=True)
               .unionByName(opts, allowMissingColumns=True).repartition("ticker"))
    days = stacked.groupBy("ticker", "date").agg(
        F.min("_rank").alias("_rank"), *(F.min_by(c, "_rank").alias(c) for c in TECHNICAL_FEATURES),
        *(F.first(c, ignorenulls=True).alias(c) for c in (*SENTIMENT_FEATURES, *OPTIONS_FEATURES)))
    out = days.where("_rank is not null").join(F.broadcast(macro.select("date", *MACRO_FEATURES)), "date", "left")
    return out.select("ticker", "date", *FEATURES)


def forward_fill(df: DataFrame, cols, partition: str = "ticker", order: str = "date",
                 backfill: bool = False) -> DataFrame:
    """Each NULL takes the latest earlier non-null value of the same ticker.

    With ``backfill=True``, NULLs still left (before a ticker's first value) then
    take the earliest later value.  That copies future values backwards, so it
    is for inspection only, never for training rows.  Both passes use running
    frames (the backward one over descending dates), so each is linear.
    """
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                      for c in df.columns])
    if backfill:
        back = (Window.partitionBy(partition).orderBy(F.col(order).desc())
                .rowsBetween(Window.unboundedPreceding, 0))
        out = out.select(*[F.last(c, ignorenulls=True).over(back).alias(c) if c in cols
                           else F.col(c) for c in out.columns])
    return out


def global_fill(df: DataFrame, cols, order: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """Each NULL takes the nearest value before it in one order over all rows, else the first after it.

    Values cross tickers, and later dates can fill earlier ones, so this is only for reproducing data
    that was filled this way; training rows use ``forward_fill``.  Rows are dealt to range partitions,
    each filled by itself; what a partition lacks comes from the last values of those before it.
    """
    dealt = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
             .checkpoint())  # partition numbers must not change between the two passes
    place = F.struct(*order)
    ends = dealt.groupBy("_part").agg(
        *(f(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), place)).alias(f"{name}_{c}")
          for c in cols for name, f in (("_first", F.min_by), ("_last", F.max_by))))
    # One row per partition, whatever the number of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_part").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    carried = ends.select("_part", *(
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before),
                   F.first(f"_first_{c}", ignorenulls=True).over(after)).alias(f"_near_{c}") for c in cols))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(F.broadcast(carried), "_part")
            .select(*(F.coalesce(F.last(c, ignorenulls=True).over(inside), f"_near_{c}").alias(c) if c in cols else c
                      for c in df.columns)))


def with_label(joined: DataFrame) -> DataFrame:
    """Adds var_95 and label_date from the next row of the same ticker; drops unlabelled rows.

    The label uses the next row's unfilled returns_1d.
    """
    w = by_ticker()
    nxt = F.lead("returns_1d").over(w)
    return (joined.withColumn("_next_return", nxt)
            .withColumn("label_date", F.lead("date").over(w))
            .where(F.col("_next_return").isNotNull())
            .withColumn("var_95", persistence_forecast(F.col("_next_return")))
            .drop("_next_return"))


def training_rows(joined: DataFrame) -> DataFrame:
    """Label, then forward fill within each ticker, then 0 for what is still NULL.

    Returns ticker, date, the 26 features as double in training order, var_95 and
    label_date.
    """
    labelled = with_label(joined)
    filled = forward_fill(labelled, set(FEATURES))
    return filled.select("ticker", "date",
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                           for c in FEATURES],
                         "var_95", "label_date")


def clip_columns(df: DataFrame, cols=FEATURES, lo: float = CLIP_LOW,
                 hi: float = CLIP_HIGH) -> DataFrame:
    """Clamp the listed columns to [lo, hi]; NULL and other columns unchanged."""
    cols = set(cols)
    return df.select(*[clamp(c, lo, hi).alias(c) if c in cols else F.col(c) for c in df.columns])


def date_split(rows: DataFrame, cutoff: str) -> DataFrame:
    """Adds split: 'test' from the cut-off on; 'train' when the label date is before it.

    Rows before the cut-off whose label date reaches it are dropped, so no
    training label overlaps the test period.
    """
    c = F.lit(cutoff).cast("date")
    split = (F.when(F.col("date") >= c, "test")
             .when(F.col("label_date") < c, "train"))
    return rows.withColumn("split", split).where(F.col("split").isNotNull())


def random_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                 keys=("ticker", "date")) -> DataFrame:
    """Adds split: a seeded pseudo-random 'train'/'test' split by a hash of the row key.

    The same row always lands on the same side, whatever the partitioning.  Rows
    of one period land on both sides, so labels can overlap in time; the
    date cut-off of ``date_split`` is the split for time-series evaluation.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    return rows.withColumn(
        "split", F.when(bucket < int(round(test_fraction * 10_000)), "test").otherwise("train"))


def contiguous_folds(positioned: DataFrame, n, k: int = 5, position: str = "position",
                     name: str = "fold") -> DataFrame:
    """Adds a 1-based fold: k contiguous blocks, the first n mod k one row larger.

    ``n`` is the row count: an int, or a column for per-group folds.
    """
    n = F.lit(n) if isinstance(n, int) else n
    q, r = F.floor(n / k), n % k
    p = F.col(position)
    big = r * (q + 1)
    fold = (F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1)
            .otherwise(F.floor((p - big - 1) / q) + r + 1))
    return positioned.withColumn(name, fold.cast("int"))


def persistence_forecast(returns_1d: Column) -> Column:
    """-1.645 * |return| * sqrt(252): the label of a return, and, applied to today's
    return, a naive forecast of tomorrow's label."""
    return F.lit(-ind.VAR_Z) * (F.abs(returns_1d) * float(ind.TRADING_DAYS ** 0.5))
