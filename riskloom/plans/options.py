"""Options-positioning jobs over the option-chain snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import is_finite, round_half_away
from riskloom.functions.rules import gamma_level
from riskloom.operators import options as opt
from riskloom.operators.ordering import global_position
from riskloom.session import run_folder
from riskloom.sources import keyed_table, versioned_table
from riskloom.sources.tables import OPTION_CONTRACTS, QUOTES, read_table

# The broad index fund whose options stand in for the market.
MARKET_INDEX = "IXF"
RANK_DAYS = 364  # days before a snapshot that its 52-week range reaches back

OPTIONS_COLUMNS = ("ticker", "date", "gamma_exposure", "iv_rank", "iv_percentile",
                   "put_call_ratio", "put_skew", "puts_volume", "calls_volume",
                   "gamma_level", "gamma_signal")


def load_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return opt.nearest_expiry_chain(read_table(spark, data_dir, OPTION_CONTRACTS))


def nearest_expiry_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts of each chain's nearest expiry, latest fetch only."""
    return load_chain(spark, data_dir)


def options_volume_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: put and call volume, their ratio, side IVs and the put skew."""
    return (opt.chain_stats(load_chain(spark, data_dir))
            .select("ticker", "snapshot_date", "puts_volume", "calls_volume",
                    "put_call_ratio", "put_iv", "call_iv", "put_skew"))


def implied_volatility_ranks(days: DataFrame) -> DataFrame:
    """Each day's call_iv within the ticker's own range of the 52 weeks up to it.

    ``days`` has one row per ticker and date.  Adds days, iv_low, iv_high, iv_rank (place in the
    range, NULL if it is a point) and iv_percentile (share of earlier days below, NULL without any).
    A window holds at most 365 values.
    """
    recent = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    year, earlier = recent.rangeBetween(-RANK_DAYS, 0), recent.rangeBetween(-RANK_DAYS, -1)
    low, high = F.col("iv_low"), F.col("iv_high")
    below = F.size(F.filter("_earlier", lambda iv: iv < F.col("call_iv")))
    return (days.withColumns({"days": F.count("*").over(year), "iv_low": F.min("call_iv").over(year),
                              "iv_high": F.max("call_iv").over(year), "_earlier": F.collect_list("call_iv").over(earlier)})
            .select("ticker", "date", "days", "call_iv", "iv_low", "iv_high",
                    F.when(high > low, (F.col("call_iv") - low) * 100 / (high - low)).alias("iv_rank"),
                    F.when(F.col("days") > 1, below * 100.0 / (F.col("days") - 1)).alias("iv_percentile")))


def iv_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's implied call volatility ranked within its own past year, per snapshot day.

    Days without a finite volatility above 0 are left out.
    """
    days = options_volume_skew(spark, data_dir).where(is_finite("call_iv")).select(
        "ticker", F.col("snapshot_date").alias("date"), F.round("call_iv", 9).alias("call_iv"))
    return implied_volatility_ranks(days.where("call_iv > 0"))


def gamma_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain: the volume-weighted IV gamma proxy and its five-level label."""
    stats = opt.chain_stats(load_chain(spark, data_dir))
    return stats.select("ticker", "snapshot_date", "gamma_exposure",
                        gamma_level("gamma_exposure").alias("gamma_level"))


def options_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily options-positioning rows for every ticker and day (not stored)."""
    return opt.options_positioning(load_chain(spark, data_dir))


def store_options(spark: SparkSession, rows: DataFrame, path: str) -> dict[str, int]:
    """Upsert by (ticker, date): a new row replaces the stored one whole."""
    rows = rows.withColumn("month_key", keyed_table.month_key("date"))
    return versioned_table.upsert(spark, rows, path, ["ticker", "date"], partition_by="month_key")


def build_options_gamma(spark: SparkSession, data_dir: str,
                        table_path: str | None = None) -> DataFrame:
    """Build and upsert the options table for all tickers and days in one job.

    Also writes the list of quoted tickers that have no option chain.
    """
    folder = run_folder(spark, "options_gamma")
    path = table_path or f"{folder}/silver_options_gamma"
    rows = options_table(spark, data_dir)
    store_options(spark, rows, path)
    quoted = read_table(spark, data_dir, QUOTES).select("ticker").distinct()
    chained = read_table(spark, data_dir, OPTION_CONTRACTS).select("ticker").distinct()
    (quoted.join(chained, "ticker", "left_anti").write.mode("errorifexists")
     .parquet(f"{folder}/tickers_without_chain"))
    return versioned_table.read(spark, path).select(*OPTIONS_COLUMNS)


def upsert_report(stored: DataFrame, earlier_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Adds ``replaced``: the key was stored before and came from the new run."""
    both = earlier_keys.join(new_keys, ["ticker", "date"], "left_semi").withColumn(
        "replaced", F.lit(True))
    return (stored.join(both, ["ticker", "date"], "left")
            .withColumn("replaced", F.coalesce("replaced", F.lit(False))))


def report_rows(options: DataFrame) -> DataFrame:
    """Ordered report: newest day first, then ticker; rounded gamma, IV rank, ratio."""
    placed = global_position(options, "date", F.col("date").desc(), [F.col("ticker").asc()])
    return placed.select(
        F.col("position").cast("int").alias("position"), "ticker", "gamma_level", "gamma_signal",
        round_half_away("gamma_exposure", 3).alias("gamma_exposure"),
        round_half_away("iv_rank", 1).alias("iv_rank"),
        round_half_away("put_call_ratio", 2).alias("put_call_ratio"))


def options_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered options report over the options table built from ``data_dir``.

    Numbering reads its rows twice, so the table is stored first and the contracts are read once.
    """
    path = f"{run_folder(spark, 'options_report')}/silver_options_gamma"
    store_options(spark, options_table(spark, data_dir), path)
    return report_rows(versioned_table.read(spark, path))


def market_put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-wide daily put/call ratio from the index fund's nearest expiry."""
    return opt.market_put_call(load_chain(spark, data_dir), MARKET_INDEX)


# Reference SQL (DuckDB, tables as views under their names).
NEAREST_EXPIRY_CHAIN_SQL = """
WITH latest AS (
    SELECT ticker, snapshot_date, max(fetched_at) AS fetched_at
    FROM option_contracts GROUP BY ticker, snapshot_date
), chosen AS (
    SELECT DISTINCT c.* FROM option_contracts c
    JOIN latest l USING (ticker, snapshot_date, fetched_at)
), nearest AS (
    SELECT ticker, snapshot_date, min(expiry) AS expiry FROM chosen GROUP BY ticker, snapshot_date
)
SELECT f.ticker, f.snapshot_date, f.contract_symbol, f.expiry, f.side, f.strike, f.volume,
       f.implied_volatility
FROM chosen f JOIN nearest n USING (ticker, snapshot_date, expiry)
"""

OPTIONS_VOLUME_SKEW_SQL = f"""
WITH chain AS ({NEAREST_EXPIRY_CHAIN_SQL}),
c AS (
    SELECT *, volume IS NOT NULL AND (isfinite(volume) OR isinf(volume)) AS vok,
           implied_volatility IS NOT NULL AND (isfinite(implied_volatility) OR isinf(implied_volatility)) AS iok
    FROM chain
), g AS (
    SELECT ticker, snapshot_date,
           coalesce(sum(CASE WHEN side = 'put' AND vok THEN volume END), 0) AS puts,
           coalesce(sum(CASE WHEN side = 'call' AND vok THEN volume END), 0) AS calls,
           count(CASE WHEN side = 'put' THEN 1 END) AS n_put,
           count(CASE WHEN side = 'call' THEN 1 END) AS n_call,
           avg(CASE WHEN side = 'put' AND iok THEN implied_volatility END) AS piv,
           avg(CASE WHEN side = 'call' AND iok THEN implied_volatility END) AS civ
    FROM c GROUP BY ticker, snapshot_date
), s AS (
    SELECT *, CASE WHEN n_put = 0 THEN 0.0 ELSE piv END AS put_iv,
              CASE WHEN n_call = 0 THEN 0.0 ELSE civ END AS call_iv
    FROM g
)
SELECT ticker, snapshot_date, CAST(puts AS BIGINT) AS puts_volume, CAST(calls AS BIGINT) AS calls_volume,
       CASE WHEN calls = 0 THEN 0.0 ELSE puts / calls END AS put_call_ratio,
       put_iv, call_iv, put_iv - call_iv AS put_skew
FROM s
"""

IV_RANK_HISTORY_SQL = f"""
WITH s AS ({OPTIONS_VOLUME_SKEW_SQL}),
d AS (
    SELECT ticker, snapshot_date AS date, round(call_iv, 9) AS call_iv
    FROM s WHERE isfinite(call_iv) AND round(call_iv, 9) > 0
)
SELECT a.ticker, a.date, count(*) AS days, a.call_iv, min(b.call_iv) AS iv_low, max(b.call_iv) AS iv_high,
       100 * (a.call_iv - min(b.call_iv)) / nullif(max(b.call_iv) - min(b.call_iv), 0) AS iv_rank,
       100.0 * count(CASE WHEN b.call_iv < a.call_iv THEN 1 END) / nullif(count(*) - 1, 0) AS iv_percentile
FROM d a JOIN d b ON a.ticker = b.ticker AND b.date BETWEEN a.date - 364 AND a.date
GROUP BY a.ticker, a.date, a.call_iv
"""

GAMMA_EXPOSURE_SQL = f"""
WITH chain AS ({NEAREST_EXPIRY_CHAIN_SQL}),
c AS (
    SELECT *, volume IS NOT NULL AND (isfinite(volume) OR isinf(volume)) AS vok,
           implied_volatility IS NOT NULL AND (isfinite(implied_volatility) OR isinf(implied_volatility)) AS iok
    FROM chain
), g AS (
    SELECT ticker, snapshot_date,
           coalesce(sum(CASE WHEN side = 'call' AND vok AND iok THEN volume * implied_volatility END), 0)
         - coalesce(sum(CASE WHEN side = 'put' AND vok AND iok THEN volume * implied_volatility END), 0) AS num,
           coalesce(sum(CASE WHEN vok THEN volume END), 0) AS den
    FROM c GROUP BY ticker, snapshot_date
), e AS (SELECT ticker, snapshot_date, CASE WHEN den = 0 THEN 0.0 ELSE num / den END AS gamma_exposure FROM g)
SELECT ticker, snapshot_date, gamma_exposure,
       CASE WHEN gamma_exposure > 0.5 THEN 'Extreme Long' WHEN gamma_exposure > 0.1 THEN 'Long'
            WHEN gamma_exposure < -0.5 THEN 'Extreme Short' WHEN gamma_exposure < -0.1 THEN 'Short'
            ELSE 'Neutral' END AS gamma_level
FROM e
"""

MARKET_PUT_CALL_RATIO_SQL = f"""
WITH chain AS ({NEAREST_EXPIRY_CHAIN_SQL}),
g AS (
    SELECT snapshot_date,
           coalesce(sum(CASE WHEN side = 'put' AND volume IS NOT NULL AND (isfinite(volume) OR isinf(volume)) THEN volume END), 0) AS puts,
           coalesce(sum(CASE WHEN side = 'call' AND volume IS NOT NULL AND (isfinite(volume) OR isinf(volume)) THEN volume END), 0) AS calls
    FROM chain WHERE ticker = 'IXF' GROUP BY snapshot_date
)
SELECT snapshot_date AS date, CASE WHEN calls = 0 THEN NULL ELSE puts / calls END AS put_call_ratio FROM g
"""
