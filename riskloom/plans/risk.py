"""Risk studies on bars, news and option chains: VaR backtest, portfolio VaR, news events, dollar gamma."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import is_finite, is_present
from riskloom.operators import indicators as ind
from riskloom.operators.bars import by_ticker
from riskloom.operators.options import latest_chain
from riskloom.operators.sentiment import DAILY_BAND
from riskloom.plans.indicators import (
    ROLLING_VOLATILITY_SQL, SIMPLE_RETURNS_SQL, VALID_BARS_SQL, VAR_TARGET_SQL, load_bars, simple_returns,
)
from riskloom.plans.macro import VOLATILITY_INDEX
from riskloom.plans.options import MARKET_INDEX
from riskloom.plans.sentiment import daily_sentiment
from riskloom.sources.tables import OPTION_CONTRACTS, read_table

VAR_TAIL = 0.05
CHI2_95 = 3.841  # 95% quantile of the chi-squared distribution with one degree of freedom
PAST_DATES = 250  # portfolio returns that a day's value at risk is taken from
HORIZONS = 5
MAX_WAIT_DAYS = 7
PLACEHOLDER_IV = 0.00001  # what the vendor sends when it has no implied volatility
CONTRACT_SIZE = 100


# --------------------------------------------------------------------------- VaR backtest

def _log_likelihood(breaches: Column, days: Column, rate: Column) -> Column:
    """Log-likelihood of ``breaches`` in ``days`` at a breach rate, with 0 * ln 0 = 0."""
    calm = days - breaches
    return (F.when(breaches > 0, breaches * F.log(rate)).otherwise(0.0)
            + F.when(calm > 0, calm * F.log(1 - rate)).otherwise(0.0))


def kupiec_statistic(breaches: Column, days: Column) -> Column:
    """Kupiec's likelihood ratio of the observed breach rate against the promised 5%."""
    ratio = 2 * (_log_likelihood(breaches, days, breaches / days)
                 - _log_likelihood(breaches, days, F.lit(VAR_TAIL)))
    return F.round(ratio, 6) + 0.0  # turns -0.0 into 0.0


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: days whose loss exceeded 1.645 volatilities, and whether they fit 5%.

    A day counts when it has a 20-bar volatility and a next-day return.
    """
    rows = ind.with_volatility(ind.with_returns(load_bars(spark, data_dir)))
    tested = (rows.select("ticker", (F.col("volatility_20d") * ind.VAR_Z).alias("var"),
                          F.lead("returns_1d").over(by_ticker()).alias("outcome"))
              .where("var is not null and outcome is not null"))
    breach = F.col("outcome") < -F.col("var")
    counts = tested.groupBy("ticker").agg(
        F.count("*").alias("days"), F.count_if(breach).alias("breaches"),
        F.max(F.when(breach, -F.col("outcome") - F.col("var"))).alias("worst_excess"))
    return (counts.withColumn("kupiec_lr", kupiec_statistic(F.col("breaches"), F.col("days")))
            .select("ticker", "days", "breaches", (F.col("breaches") / F.col("days")).alias("breach_rate"),
                    "worst_excess", "kupiec_lr", (F.col("kupiec_lr") > CHI2_95).alias("rejected")))


# --------------------------------------------------------------------------- portfolio VaR

def historical_var(returns: DataFrame, past_dates: int = PAST_DATES, tail: float = VAR_TAIL) -> DataFrame:
    """Adds var_95, expected_shortfall and breach to one portfolio's returns (date, portfolio_return).

    Both figures come from the ``past_dates`` returns before a date and are NULL while there
    are fewer.  The window spans the whole table, which has one row per trading day.
    """
    worst = math.ceil(past_dates * tail)
    before = Window.orderBy("date").rowsBetween(-past_dates, -1)
    past = F.collect_list("portfolio_return").over(before)
    losses = F.slice(F.sort_array("_past"), 1, worst)
    mean = F.aggregate("_losses", F.lit(0.0), lambda total, x: total + x) / worst
    return (returns.withColumn("_past", past)
            .withColumn("_losses", F.when(F.size("_past") == past_dates, losses))
            .withColumn("var_95", -F.element_at("_losses", worst))
            # Rounding must not put the mean of equal losses below their value.
            .withColumn("expected_shortfall", F.when(F.col("var_95").isNotNull(), F.greatest(-mean, "var_95")))
            .withColumn("breach", F.col("portfolio_return") < -F.col("var_95"))
            .drop("_past", "_losses"))


def portfolio_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value at risk and expected shortfall of all tickers held in equal parts, with breaches.

    A date's return is the mean over the tickers that have one; the volatility index cannot be held.
    """
    held = simple_returns(spark, data_dir).where((F.col("ticker") != VOLATILITY_INDEX) & is_finite("returns_1d"))
    return historical_var(held.groupBy("date").agg(F.count("*").alias("tickers"),
                                                   F.avg("returns_1d").alias("portfolio_return")))


# --------------------------------------------------------------------------- news events

def first_bar_after(events: DataFrame, bars: DataFrame, columns: list[str]) -> DataFrame:
    """Adds the given columns of the ticker's first bar on or after each event's date.

    Events and bars are sorted together, newest first, and each event takes the last bar
    passed, so no event is paired with more than one bar.  Events without one get NULLs.
    """
    both = (events.withColumn("_bar", F.lit(None).cast(bars.select(F.struct(*columns)).schema[0].dataType))
            .unionByName(bars.select("ticker", "date", F.struct(*columns).alias("_bar")), allowMissingColumns=True)
            .withColumn("_event", F.col("_bar").isNull()))
    newest_first = (Window.partitionBy("ticker").orderBy(F.desc("date"), "_event")
                    .rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("_bar", F.last("_bar", ignorenulls=True).over(newest_first))
            .where("_event").select(*events.columns, "_bar.*"))


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return over the broad index 1 to 5 bars after bullish, neutral and bearish news days.

    An event starts at the ticker's first bar within seven days; horizons that lack a bar
    of the ticker or of the index, or start from a close of 0, are left out.
    """
    score = F.col("avg_sentiment")
    label = F.when(score > DAILY_BAND, "Bullish").when(score < -DAILY_BAND, "Bearish").otherwise("Neutral")
    events = (daily_sentiment(spark, data_dir).where(F.col("ticker") != MARKET_INDEX)
              .select("ticker", "date", label.alias("label")))
    bars = load_bars(spark, data_dir)
    later = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("date", h).over(by_ticker()).alias("end"),
                               F.lead("close", h).over(by_ticker()).alias("end_close"))
                      for h in range(1, HORIZONS + 1)))
    ahead = bars.select("ticker", "date", F.col("date").alias("start"), F.col("close").alias("start_close"),
                        later.alias("later"))
    moves = (first_bar_after(events, ahead, ["start", "start_close", "later"])
             .where(F.datediff("start", "date") <= MAX_WAIT_DAYS)
             .select("label", "start", "start_close", F.inline("later"))
             .where("end is not null and start_close != 0"))
    # One row per trading day, so its size follows the calendar and not the data.
    index = bars.where(F.col("ticker") == MARKET_INDEX)
    for side in ("start", "end"):
        moves = moves.join(F.broadcast(index.select(F.col("date").alias(side), F.col("close").alias(f"{side}_index"))),
                           side)
    abnormal = F.col("end_close") / F.col("start_close") - F.col("end_index") / F.col("start_index")
    return (moves.where("start_index != 0").select("label", "horizon", abnormal.alias("abnormal"))
            .groupBy("label", "horizon").agg(
                F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal_return"),
                F.avg((F.col("abnormal") > 0).cast("double")).alias("positive_share")))


# --------------------------------------------------------------------------- dollar gamma

def dollar_gamma(spot: Column, strike: Column, volatility: Column, days: Column,
                 open_interest: Column) -> Column:
    """Dollars of delta that a contract's holders gain when the underlying moves by 1%.

    Black-Scholes gamma without interest or dividends.
    """
    spread = volatility * F.sqrt(days / 365)
    d = (F.log(spot / strike) + spread * spread / 2) / spread
    gamma = F.exp(-d * d / 2) / (math.sqrt(2 * math.pi) * spot * spread)
    return gamma * open_interest * CONTRACT_SIZE * spot * spot * 0.01


def dollar_gamma_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: dollar gamma of calls and puts over the whole option chain.

    Contracts without a strike, open interest, implied volatility or time to expiry count
    as listed but not as usable.  Days without a bar, or with a close of 0, have no row.
    """
    chain = latest_chain(read_table(spark, data_dir, OPTION_CONTRACTS)).withColumnRenamed("snapshot_date", "date")
    closes = load_bars(spark, data_dir).where("close > 0").select("ticker", "date", "close")
    usable = (is_present("strike") & (F.col("strike") > 0) & (F.col("expiry") > F.col("date"))
              & is_present("open_interest") & is_present("implied_volatility")
              & (F.col("implied_volatility") > PLACEHOLDER_IV))
    gamma = F.when(usable, dollar_gamma(F.col("close"), F.col("strike"), F.col("implied_volatility"),
                                        F.datediff("expiry", "date"), F.col("open_interest")))

    def side_sum(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("gamma"))), F.lit(0.0)).alias(f"{side}_gamma")

    sums = (chain.join(closes, ["ticker", "date"]).select("ticker", "date", "side", gamma.alias("gamma"))
            .groupBy("ticker", "date").agg(F.count("*").alias("contracts"), F.count("gamma").alias("usable"),
                                           side_sum("call"), side_sum("put")))
    return sums.withColumn("net_gamma", F.col("call_gamma") - F.col("put_gamma"))


# Reference SQL (DuckDB, tables as views under their names).
VAR_BACKTEST_SQL = f"""
WITH v AS ({ROLLING_VOLATILITY_SQL}), t AS ({VAR_TARGET_SQL}),
d AS (
    SELECT ticker, 1.645 * volatility_20d AS var, next_day_return AS r
    FROM v JOIN t USING (ticker, date) WHERE volatility_20d IS NOT NULL
), c AS (
    SELECT ticker, count(*) AS days, count(*) FILTER (r < -var) AS breaches,
           max(-r - var) FILTER (r < -var) AS worst_excess
    FROM d GROUP BY ticker
), k AS (
    SELECT *, round(2 * (
        CASE WHEN breaches > 0 THEN breaches * ln(breaches / days / 0.05) ELSE 0 END
        + CASE WHEN breaches < days THEN (days - breaches) * ln((1 - breaches / days) / 0.95) ELSE 0 END), 6) AS kupiec_lr
    FROM c
)
SELECT ticker, days, breaches, breaches / days AS breach_rate, worst_excess, kupiec_lr, kupiec_lr > 3.841 AS rejected
FROM k
"""

DOLLAR_GAMMA_EXPOSURE_SQL = f"""
WITH bars AS ({VALID_BARS_SQL}),
latest AS (
    SELECT ticker, snapshot_date, max(fetched_at) AS fetched_at FROM option_contracts GROUP BY ALL
), chain AS (
    SELECT DISTINCT c.* FROM option_contracts c JOIN latest USING (ticker, snapshot_date, fetched_at)
), c AS (
    SELECT c.ticker, c.snapshot_date AS date, side, close AS s, strike AS k, implied_volatility AS v, open_interest AS oi,
           (expiry - snapshot_date) / 365.0 AS t,
           coalesce(strike > 0 AND expiry > snapshot_date AND (isfinite(open_interest) OR isinf(open_interest))
                    AND (isfinite(v) OR isinf(v)) AND v > 0.00001, false) AS ok
    FROM chain c JOIN bars b ON b.ticker = c.ticker AND b.date = c.snapshot_date WHERE close > 0
), g AS (
    SELECT *, CASE WHEN ok THEN exp(-pow((ln(s / k) + v * v * t / 2) / (v * sqrt(t)), 2) / 2)
                                / (sqrt(2 * pi()) * s * v * sqrt(t)) * oi * s * s END AS gamma
    FROM c
), e AS (
    SELECT ticker, date, count(*) AS contracts, count(gamma) AS usable,
           coalesce(sum(gamma) FILTER (side = 'call'), 0) AS call_gamma,
           coalesce(sum(gamma) FILTER (side = 'put'), 0) AS put_gamma
    FROM g GROUP BY ticker, date
)
SELECT *, call_gamma - put_gamma AS net_gamma FROM e
"""

PORTFOLIO_VAR_SQL = f"""
WITH r AS ({SIMPLE_RETURNS_SQL}),
p AS (
    SELECT date, count(*) AS tickers, avg(returns_1d) AS portfolio_return, row_number() OVER (ORDER BY date) AS i
    FROM r WHERE ticker <> '^VLX' AND isfinite(returns_1d) GROUP BY date
), past AS (
    SELECT a.i, b.portfolio_return AS r, row_number() OVER (PARTITION BY a.i ORDER BY b.portfolio_return) AS k
    FROM p a JOIN p b ON b.i BETWEEN a.i - 250 AND a.i - 1 WHERE a.i > 250
), v AS (
    SELECT i, -max(r) AS var_95, -avg(r) AS expected_shortfall FROM past WHERE k <= 13 GROUP BY i
)
SELECT date, tickers, portfolio_return, var_95, expected_shortfall, portfolio_return < -var_95 AS breach
FROM p LEFT JOIN v USING (i)
"""
