"""Macro jobs: index series, point-in-time yields, daily snapshots and history exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.operators import bars as bars_ops
from riskloom.operators import macro as mac
from riskloom.operators import options as opt
from riskloom.plans.indicators import load_bars
from riskloom.plans.options import MARKET_INDEX
from riskloom.session import run_folder
from riskloom.sources import versioned_table
from riskloom.sources.exports import PRICE_HISTORY_SCHEMA, check_csv_history, write_csv_export
from riskloom.sources.tables import (MACRO_HISTORY, OPTION_CONTRACTS, QUOTES,
                                     YIELD_OBSERVATIONS, read_history, read_table)

# The fixed quote series used as macro inputs.
VOLATILITY_INDEX = "^VLX"
DOLLAR_FUND = "UDX"

# Default snapshot calendar and export window.
CALENDAR_START = dt.date(2021, 1, 4)
CALENDAR_END = dt.date(2025, 12, 31)
# Business-day backfill: 1825 days back from the end; a missing index close is 18.0.
BACKFILL_DAYS = 1825
BACKFILL_DEFAULT_VIX = 18.0
# Price history export windows (days back from the end, end excluded).
PRICE_EXPORT_DAYS = {"five_year": 1825, "six_month": 180}

MACRO_COLUMNS = ("date", "vix", "treasury_2y", "treasury_5y", "treasury_10y",
                 "yield_curve_slope", "dollar_index", "put_call_ratio", "market_regime")


def vix_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility-index closes as (date, vix)."""
    s = bars_ops.single_series(read_table(spark, data_dir, QUOTES), VOLATILITY_INDEX)
    return s.select("date", F.col("close").alias("vix"))


def dollar_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dollar-index proxy (close - 20) * 5 + 90 from the dollar fund."""
    s = bars_ops.single_series(read_table(spark, data_dir, QUOTES), DOLLAR_FUND)
    return s.select("date", "close", rules.dollar_index("close").alias("dollar_index"))


def latest_yields(spark: SparkSession, data_dir: str, start=CALENDAR_START,
                  end=CALENDAR_END) -> DataFrame:
    """Point-in-time 2, 5 and 10-year treasury yields per weekday."""
    calendar = mac.weekday_calendar(spark, start, end)
    return mac.point_in_time_yields(read_table(spark, data_dir, YIELD_OBSERVATIONS), calendar, end)


def macro_history_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, inversion flag and rule-derived regime for each day of the macro history."""
    out = mac.history_regimes(read_history(spark, data_dir, MACRO_HISTORY))
    return out.select("date", "vix", "yield_curve_slope", "inverted", "market_regime",
                      "market_regime_encoded", "stored_regime")


def macro_rows(spark: SparkSession, data_dir: str, start=CALENDAR_START, end=CALENDAR_END,
               vix_feed: bool = True) -> DataFrame:
    """The macro snapshot for every weekday in [start, end] (not stored).

    ``vix_feed=False`` computes the snapshot as if the volatility-index feed were down.
    """
    calendar = mac.weekday_calendar(spark, start, end)
    yields = mac.point_in_time_yields(read_table(spark, data_dir, YIELD_OBSERVATIONS),
                                      calendar, end)
    chain = opt.nearest_expiry_chain(read_table(spark, data_dir, OPTION_CONTRACTS))
    put_call = opt.market_put_call(chain, MARKET_INDEX)
    vix = vix_series(spark, data_dir) if vix_feed else None
    dollar = dollar_index_series(spark, data_dir)
    return mac.macro_snapshot(calendar, end, vix, yields, dollar, put_call)


def store_macro(spark: SparkSession, rows: DataFrame, path: str) -> dict[str, int]:
    """Upsert by date: a rerun replaces the whole row, NULLs included."""
    rows = rows.withColumn("year", F.year("date"))
    return versioned_table.upsert(spark, rows, path, ["date"], partition_by="year")


def build_macro_features(spark: SparkSession, data_dir: str, start=CALENDAR_START,
                         end=CALENDAR_END, table_path: str | None = None) -> DataFrame:
    """Compute every day's macro snapshot in one job and upsert it by date."""
    path = table_path or f"{run_folder(spark, 'macro_features')}/silver_macro_features"
    store_macro(spark, macro_rows(spark, data_dir, start, end), path)
    return versioned_table.read(spark, path).select(*MACRO_COLUMNS)


def latest_macro_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest rows of the macro table, newest first."""
    return macro_rows(spark, data_dir).orderBy(F.col("date").desc()).limit(5)


def macro_upsert_report(stored: DataFrame, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Adds ``replaced``: the date was in the earlier run and came from the new run."""
    both = earlier.select("date").join(new.select("date"), "date", "left_semi").withColumn(
        "replaced", F.lit(True))
    return (stored.join(both, "date", "left")
            .withColumn("replaced", F.coalesce("replaced", F.lit(False))))


def backfill_macro_calendar(spark: SparkSession, data_dir: str, end=CALENDAR_END,
                            export_path: str | None = None) -> DataFrame:
    """Business-day calendar of the last 1825 days with the index close looked up by date.

    The lookup is exact-date and excludes the end date, so the end date and days
    without a close get 18.0.  Writes the (date, vix) CSV export with a header.
    """
    end_d = F.lit(str(end)).cast("date")
    calendar = mac.weekday_calendar(
        spark, (dt.date.fromisoformat(str(end)) - dt.timedelta(days=BACKFILL_DAYS)), end)
    closes = vix_series(spark, data_dir).where(F.col("date") < end_d)
    out = (calendar.join(closes, "date", "left")
           .select("date", F.coalesce("vix", F.lit(BACKFILL_DEFAULT_VIX)).alias("vix")))
    path = export_path or f"{run_folder(spark, 'macro_history_export')}/historical_macro"
    write_csv_export(out, path)
    return spark.read.schema("date date, vix double").option("header", True).csv(path)


def price_history_rows(bars: DataFrame, end, form: str = "five_year") -> DataFrame:
    """Bars with date in [end - days, end); the six-month form carries no open."""
    days = PRICE_EXPORT_DAYS[form]
    end_d = F.lit(str(end)).cast("date")
    rows = bars.where((F.col("date") >= F.date_sub(end_d, days)) & (F.col("date") < end_d))
    open_col = F.col("open") if form == "five_year" else F.lit(None).cast("double")
    return rows.select("ticker", "date", "close", "high", "low", "volume", open_col.alias("open"))


def backfill_price_history(spark: SparkSession, data_dir: str, end=CALENDAR_END,
                           form: str = "five_year", export_path: str | None = None) -> DataFrame:
    """Export a window of daily bars for all tickers as a headed CSV history."""
    out = price_history_rows(load_bars(spark, data_dir), end, form)
    path = export_path or f"{run_folder(spark, 'price_history_export')}/price_history_{form}"
    write_csv_export(out, path)
    return out


def import_price_history(spark: SparkSession, csv_path: str, history_path: str, rejects_path: str) -> DataFrame:
    """Read an exported price history back in; return every record with its reject_reason.

    Accepted records are stored at ``history_path`` for the training jobs, rejected ones at
    ``rejects_path`` with their text; both must be new.
    """
    folder = run_folder(spark, "price_history_import")
    check_csv_history(spark, csv_path, PRICE_HISTORY_SCHEMA).write.parquet(folder)
    rows = spark.read.parquet(folder)
    rows.where("reject_reason IS NULL").drop("reject_reason", "raw").write.parquet(history_path)
    rows.where("reject_reason IS NOT NULL").select("reject_reason", "raw").write.parquet(rejects_path)
    return rows.drop("raw")


# Reference SQL (DuckDB, tables as views under their names).
VIX_SERIES_SQL = """
WITH ranked AS (
    SELECT trade_date, close, row_number() OVER (PARTITION BY trade_date
                                                 ORDER BY pulled_at DESC, close DESC) AS rn
    FROM quote_landing WHERE ticker = '^VLX' AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
)
SELECT trade_date AS date, close AS vix FROM ranked WHERE rn = 1
"""

DOLLAR_INDEX_SERIES_SQL = """
WITH ranked AS (
    SELECT trade_date, close, row_number() OVER (PARTITION BY trade_date
                                                 ORDER BY pulled_at DESC, close DESC) AS rn
    FROM quote_landing WHERE ticker = 'UDX' AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
)
SELECT trade_date AS date, close, (close - 20) * 5 + 90 AS dollar_index FROM ranked WHERE rn = 1
"""

MACRO_HISTORY_REGIMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM macro_history),
s AS (SELECT *, treasury_10y - treasury_2y AS slope FROM d),
r AS (
    SELECT date, vix, slope, market_regime AS stored_regime,
           CASE WHEN vix > 25 THEN 'Risk-Off' WHEN slope < -0.5 THEN 'Risk-Off'
                WHEN vix < 15 THEN 'Risk-On' ELSE 'Neutral' END AS regime
    FROM s
)
SELECT date, vix, slope AS yield_curve_slope, slope < 0 AS inverted, regime AS market_regime,
       CAST(CASE regime WHEN 'Risk-On' THEN 1 WHEN 'Neutral' THEN 0 ELSE -1 END AS INTEGER)
           AS market_regime_encoded,
       stored_regime
FROM r
"""


def yield_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treasury observations whose published value changed after first publication.

    One row per revision: series, observation date, the value before and after,
    the change where both parse as numbers, and how many days after the
    observation date the revision was published.
    """
    obs = (read_table(spark, data_dir, YIELD_OBSERVATIONS)
           .dropDuplicates(["series_id", "obs_date", "realtime_start"]))
    by_version = Window.partitionBy("series_id", "obs_date").orderBy("realtime_start")
    prior = F.lag("value").over(by_version)
    out = obs.select("series_id", "obs_date", "realtime_start", prior.alias("previous_value"),
                     F.col("value").alias("revised_value"))
    def as_num(c: str):
        return F.when(F.col(c).rlike(mac.DECIMAL_TEXT), F.trim(c).cast("double"))

    return (out.where(F.col("previous_value").isNotNull()
                      & (F.col("previous_value") != F.col("revised_value")))
            .select("series_id", "obs_date", "previous_value", "revised_value",
                    (as_num("revised_value") - as_num("previous_value")).alias("change"),
                    F.datediff("realtime_start", "obs_date").alias("days_after")))

# Five-year price export (default end 2025-12-31): bars with date in [end - 1825 days, end).
BACKFILL_PRICE_HISTORY_SQL = """
WITH valid AS (
    SELECT * FROM quote_landing
    WHERE open IS NOT NULL AND (isfinite(open) OR isinf(open))
      AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
      AND low IS NOT NULL AND (isfinite(low) OR isinf(low))
      AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
      AND volume IS NOT NULL AND (isfinite(volume) OR isinf(volume))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY pulled_at DESC, close DESC) AS rn
    FROM valid
)
SELECT ticker, trade_date AS date, close, high, low, CAST(volume AS BIGINT) AS volume, open
FROM ranked
WHERE rn = 1 AND trade_date >= DATE '2025-12-31' - INTERVAL 1825 DAY AND trade_date < DATE '2025-12-31'
"""

# Business-day calendar with the exact-date index close before the end, else 18.0.
BACKFILL_MACRO_CALENDAR_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM generate_series(DATE '2025-12-31' - INTERVAL 1825 DAY, DATE '2025-12-31', INTERVAL 1 DAY) t(d)
    WHERE dayofweek(d) BETWEEN 1 AND 5
), vix AS ({VIX_SERIES_SQL})
SELECT days.date, coalesce(CASE WHEN days.date < DATE '2025-12-31' THEN vix.vix END, 18.0) AS vix
FROM days LEFT JOIN vix ON days.date = vix.date
"""
