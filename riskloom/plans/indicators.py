"""Technical-indicator jobs over the landed quotes.

Every job reads ``quote_landing`` from ``data_dir``, builds valid bars (latest
valid pull per ticker and day) and computes per-ticker series in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import bars as bars_ops
from riskloom.operators import indicators as ind
from riskloom.session import run_folder
from riskloom.sources import keyed_table
from riskloom.sources.tables import QUOTES, read_table
from riskloom.streaming import live_indicators
from riskloom.streaming.topic_ingest import topic_stream


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_ops.valid_bars(read_table(spark, data_dir, QUOTES))


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and five-bar simple returns of the close for every bar."""
    out = ind.with_returns(load_bars(spark, data_dir))
    return out.select("ticker", "date", "close", "returns_1d", "returns_5d")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder's 14-bar RSI for every bar."""
    return ind.smoothed_indicators(load_bars(spark, data_dir)).select("ticker", "date", "rsi_14")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD 12/26 line, its 9-bar signal and their difference for every bar."""
    return (ind.smoothed_indicators(load_bars(spark, data_dir))
            .select("ticker", "date", "macd", "macd_signal", "macd_diff"))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder-smoothed 14-bar ATR with a 0.0 warm-up."""
    return ind.smoothed_indicators(load_bars(spark, data_dir)).select("ticker", "date", "atr")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar Bollinger bands and the close's position in them."""
    out = ind.with_bollinger(load_bars(spark, data_dir))
    return out.select("ticker", "date", "bb_high", "bb_mid", "bb_low", "bb_position")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar sample volatility of daily returns, not annualised."""
    out = ind.with_volatility(ind.with_returns(load_bars(spark, data_dir)))
    return out.select("ticker", "date", "volatility_20d")


def var_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day return, its annualised magnitude and the 95% scaled VaR label."""
    out = ind.var_label(ind.with_returns(load_bars(spark, data_dir)))
    return out.select("ticker", "date", "next_day_return", "realized_vol", "var_95")


def volatility_var_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled bar's 20-day return volatility next to its next-day VaR label."""
    with_vol = ind.with_volatility(ind.with_returns(load_bars(spark, data_dir)))
    return ind.var_label(with_vol).select("ticker", "date", "volatility_20d", "var_95")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: number of bars, first and last date, min and max close."""
    return (load_bars(spark, data_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close")))


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve indicators for every bar of every ticker (not stored)."""
    return ind.technical_indicators(load_bars(spark, data_dir))


def summarize_indicators(indicators: DataFrame) -> DataFrame:
    """Per ticker: row count and rounded means of RSI, ATR, volatility and daily return.

    The 0.0 ATR warm-up rows count and lower the mean, as stored.
    """
    return (indicators.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.round(F.avg("rsi_14"), 2).alias("avg_rsi"),
        F.round(F.avg("atr"), 2).alias("avg_atr"),
        F.round(F.avg("volatility_20d"), 4).alias("avg_volatility"),
        F.round(F.avg("returns_1d"), 4).alias("avg_return"))
        .orderBy("ticker"))


def indicator_run_report(requested: DataFrame, bars: DataFrame, offered: DataFrame,
                         stored_keys: DataFrame | None) -> DataFrame:
    """Per requested ticker: bars found, rows offered, rows inserted, has_data.

    ``requested`` has one ``ticker`` column; ``offered`` holds the indicator rows
    of the run; ``stored_keys`` the (ticker, date) keys already stored.
    """
    bar_counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    fresh = offered.select("ticker", "date")
    if stored_keys is not None:
        fresh = fresh.join(stored_keys.select("ticker", "date"), ["ticker", "date"], "left_anti")
    inserted = fresh.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_inserted"))
    offered_counts = offered.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_offered"))
    return (requested.select("ticker").distinct()
            .join(bar_counts, "ticker", "left")
            .join(offered_counts, "ticker", "left")
            .join(inserted, "ticker", "left")
            .select("ticker",
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                    F.coalesce("rows_offered", F.lit(0)).cast("bigint").alias("rows_offered"),
                    F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                    (F.coalesce("bars", F.lit(0)) > 0).alias("has_data")))


def store_indicators(spark: SparkSession, indicators: DataFrame, path: str) -> dict[str, int]:
    """Insert-if-absent by (ticker, date): stored rows are never revised."""
    rows = indicators.withColumn("month_key", keyed_table.month_key("date"))
    return keyed_table.insert_if_absent(spark, rows, path, ["ticker", "date"],
                                        partition_by="month_key")


def build_technical_indicators(spark: SparkSession, data_dir: str,
                               table_path: str | None = None) -> DataFrame:
    """Compute all indicators for all tickers in one job and store them first-wins.

    Writes the indicator table (insert-if-absent), a run report per requested
    ticker and the per-ticker summary next to it, and returns the stored table.
    """
    folder = run_folder(spark, "technical_indicators")
    path = table_path or f"{folder}/silver_technical_indicators"
    quotes = read_table(spark, data_dir, QUOTES)
    bars = bars_ops.valid_bars(quotes)
    stored_before = keyed_table.read_if_exists(spark, path)
    indicators = ind.technical_indicators(bars).persist()
    try:
        # The report is written before the insert, so it compares with the table as it was.
        # One indicator row per bar, so the persisted rows also give the bar counts.
        report = indicator_run_report(quotes.select("ticker"), indicators, indicators, stored_before)
        report.write.mode("errorifexists").parquet(f"{folder}/run_report")
        store_indicators(spark, indicators, path)
        summarize_indicators(spark.read.parquet(path)).write.mode("errorifexists").parquet(
            f"{folder}/indicator_summary")
    finally:
        indicators.unpersist()
    return spark.read.parquet(path).select("ticker", "date", *ind.INDICATOR_COLUMNS)


def stream_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the bar records as a stream and keep their indicators current; return the live table."""
    tables = live_indicators.LiveTables.under(run_folder(spark, "live_indicators"))
    live_indicators.follow_bars(topic_stream(spark, data_dir), tables)
    return live_indicators.live_indicators(spark, tables)


def indicator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the stored indicator table built from ``data_dir``."""
    return summarize_indicators(build_technical_indicators(spark, data_dir))


def revise_stale(spark: SparkSession, stale_keys: DataFrame, current: DataFrame,
                 path: str) -> dict[str, int]:
    """Replace stored rows whose keys are in ``stale_keys`` with their current values.

    First-wins storage never revises a row by itself; this is the explicit,
    opt-in correction for rows that late or corrected bars made stale.
    """
    rows = current.join(stale_keys.select("ticker", "date"), ["ticker", "date"], "left_semi")
    rows = rows.select("ticker", "date", *ind.INDICATOR_COLUMNS).withColumn(
        "month_key", keyed_table.month_key("date"))
    return keyed_table.upsert(spark, rows, path, ["ticker", "date"], partition_by="month_key")


def late_revisions(spark: SparkSession, current: DataFrame, path: str, revise: bool = False) -> DataFrame:
    """The rows stored at ``path`` that the ``current`` indicators disagree with.

    With ``revise`` the stored rows are also replaced by their current values.
    """
    stale = ind.revisions(spark.read.parquet(path), current)
    if revise:
        stale = stale.checkpoint()  # the comparison must not run again on the revised table
        revise_stale(spark, stale, current, path)
    return stale


# Reference SQL (DuckDB, tables as views under their names) for the window-based jobs.
# NaN is tested as "not finite and not infinite": DuckDB folds isnan() away using
# Parquet column statistics that do not record NaN.
VALID_BARS_SQL = """
WITH valid AS (
    SELECT * FROM quote_landing
    WHERE open IS NOT NULL AND (isfinite(open) OR isinf(open)) AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
      AND low IS NOT NULL AND (isfinite(low) OR isinf(low)) AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
      AND volume IS NOT NULL AND (isfinite(volume) OR isinf(volume))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY pulled_at DESC, close DESC) AS rn
    FROM valid
)
SELECT ticker, trade_date AS date, open, high, low, close, CAST(volume AS BIGINT) AS volume
FROM ranked WHERE rn = 1
"""

SIMPLE_RETURNS_SQL = f"""
WITH bars AS ({VALID_BARS_SQL})
SELECT ticker, date, close,
       CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1 END AS returns_1d,
       CASE WHEN lag(close, 5) OVER w <> 0 THEN close / lag(close, 5) OVER w - 1 END AS returns_5d
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

SERIES_COVERAGE_SQL = f"""
WITH bars AS ({VALID_BARS_SQL})
SELECT ticker, count(*) AS bar_count, min(date) AS first_date, max(date) AS last_date,
       min(close) AS min_close, max(close) AS max_close
FROM bars GROUP BY ticker
"""

BOLLINGER_BANDS_SQL = f"""
WITH bars AS ({VALID_BARS_SQL}),
stats AS (
    SELECT ticker, date, close,
           count(close) OVER w AS n, avg(close) OVER w AS m, stddev_pop(close) OVER w AS sd
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), bands AS (
    SELECT ticker, date, close,
           CASE WHEN n = 20 THEN m + 2 * sd END AS bb_high,
           CASE WHEN n = 20 THEN m END AS bb_mid,
           CASE WHEN n = 20 THEN m - 2 * sd END AS bb_low
    FROM stats
)
SELECT ticker, date, bb_high, bb_mid, bb_low,
       CASE WHEN bb_high - bb_low <> 0 THEN (close - bb_low) / (bb_high - bb_low) END AS bb_position
FROM bands
"""

RETURNS_SQL = f"""
WITH bars AS ({VALID_BARS_SQL})
SELECT ticker, date, close,
       CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1 END AS returns_1d
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT ticker, date,
       CASE WHEN count(returns_1d) OVER w = 20 THEN stddev_samp(returns_1d) OVER w END AS volatility_20d
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

VAR_TARGET_SQL = f"""
WITH r AS ({RETURNS_SQL}),
n AS (SELECT ticker, date, lead(returns_1d) OVER (PARTITION BY ticker ORDER BY date) AS nr FROM r)
SELECT ticker, date, nr AS next_day_return, abs(nr) * sqrt(252.0) AS realized_vol,
       -1.645 * (abs(nr) * sqrt(252.0)) AS var_95
FROM n WHERE nr IS NOT NULL
"""

VOLATILITY_VAR_LABEL_SQL = f"""
WITH v AS ({ROLLING_VOLATILITY_SQL}), t AS ({VAR_TARGET_SQL})
SELECT t.ticker, t.date, v.volatility_20d, t.var_95
FROM t JOIN v ON t.ticker = v.ticker AND t.date = v.date
"""
