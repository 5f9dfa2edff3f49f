"""Options positioning from option-chain snapshots.

A (ticker, snapshot_date) chain may be fetched several times a day; only the
latest fetch counts and only its nearest expiry.  One chain is one day's listing
of one underlying, bounded by the contracts listed that day, so a wide index
ladder is a large group but never a share of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.functions.columns import is_present, ratio_or

CHAIN_KEYS = ("ticker", "snapshot_date")
CHAIN_COLUMNS = ("ticker", "snapshot_date", "contract_symbol", "expiry", "side", "strike",
                 "volume", "implied_volatility")
ROWS_PER_TASK = 200_000  # whole contract rows that a task sorts and compares, about 300 MB


def _latest_fetch(contracts: DataFrame) -> DataFrame:
    """Rows of each chain's latest fetch, repeats included."""
    latest = F.max("fetched_at").over(Window.partitionBy(*CHAIN_KEYS))
    return contracts.withColumn("_latest", latest).where("fetched_at = _latest").drop("_latest")


def latest_chain(contracts: DataFrame) -> DataFrame:
    """Contracts of all expiries in the latest fetch of each chain; identical rows count once.

    Whole rows are held to tell copies apart, so the chains are dealt over as many tasks as
    the number of rows asks for.  ``contracts`` should be stored, as it is counted first.
    """
    tasks = max(contracts.sparkSession.sparkContext.defaultParallelism, contracts.count() // ROWS_PER_TASK + 1)
    return _latest_fetch(contracts.repartition(tasks, *CHAIN_KEYS)).dropDuplicates()


def nearest_expiry_chain(contracts: DataFrame) -> DataFrame:
    """Contracts of the nearest expiry in the latest fetch of each chain, both sides.

    Identical rows count once; NaN and NULL values are kept as they are.  The
    contracts are shuffled once, by chain; the latest-fetch and nearest-expiry
    picks, the de-duplication and the per-chain aggregates downstream all reuse
    that partitioning.
    """
    latest = _latest_fetch(contracts.select(*CHAIN_COLUMNS, "fetched_at"))
    nearest = (latest.withColumn("_nearest", F.min("expiry").over(Window.partitionBy(*CHAIN_KEYS)))
               .where(F.col("expiry") == F.col("_nearest")))
    return nearest.select(*CHAIN_COLUMNS, "fetched_at").dropDuplicates().select(*CHAIN_COLUMNS)


def chain_stats(chain: DataFrame) -> DataFrame:
    """Per chain: side volumes, put/call ratio, side IVs, put skew and the gamma proxy.

    A NaN or NULL volume or implied volatility is missing.  Volumes sum the
    present values (0 if none); the ratio is 0 when calls_volume is 0.  A side's
    IV is the plain mean of its present IVs, 0 with no contracts on that side and
    NULL with contracts but no IV.  The gamma proxy is
    (sum call volume*iv - sum put volume*iv) / (sum of all present volumes),
    0 when that divisor is 0; a volume without IV still counts in the divisor.
    """
    is_put, is_call = F.col("side") == "put", F.col("side") == "call"
    vol_ok, iv_ok = is_present("volume"), is_present("implied_volatility")
    weighted = F.col("volume") * F.col("implied_volatility")

    def side_sum(side, value, ok):
        return F.coalesce(F.sum(F.when(side & ok, value)), F.lit(0.0))

    def side_iv(side):
        return F.when(F.count(F.when(side, 1)) == 0, F.lit(0.0)).otherwise(
            F.avg(F.when(side & iv_ok, F.col("implied_volatility"))))

    stats = chain.groupBy(*CHAIN_KEYS).agg(
        side_sum(is_put, F.col("volume"), vol_ok).alias("puts_sum"),
        side_sum(is_call, F.col("volume"), vol_ok).alias("calls_sum"),
        side_iv(is_put).alias("put_iv"),
        side_iv(is_call).alias("call_iv"),
        side_sum(is_call, weighted, vol_ok & iv_ok).alias("call_weighted"),
        side_sum(is_put, weighted, vol_ok & iv_ok).alias("put_weighted"),
        F.coalesce(F.sum(F.when(vol_ok, F.col("volume"))), F.lit(0.0)).alias("all_volume"),
    )
    return stats.select(
        *CHAIN_KEYS,
        F.col("puts_sum").cast("bigint").alias("puts_volume"),
        F.col("calls_sum").cast("bigint").alias("calls_volume"),
        ratio_or("puts_sum", "calls_sum", 0.0).alias("put_call_ratio"),
        "put_iv", "call_iv",
        (F.col("put_iv") - F.col("call_iv")).alias("put_skew"),
        ratio_or(F.col("call_weighted") - F.col("put_weighted"), "all_volume", 0.0)
        .alias("gamma_exposure"),
    )


def options_positioning(chain: DataFrame) -> DataFrame:
    """The daily options table: volumes, ratio, skew, gamma proxy, IV rank, level, signal."""
    stats = chain_stats(chain)
    return stats.select(
        "ticker", F.col("snapshot_date").alias("date"),
        "gamma_exposure",
        rules.iv_rank("call_iv").alias("iv_rank"),
        rules.iv_rank("call_iv").alias("iv_percentile"),
        "put_call_ratio", "put_skew", "puts_volume", "calls_volume",
        rules.gamma_level("gamma_exposure").alias("gamma_level"),
        rules.gamma_signal("gamma_exposure", "put_call_ratio").alias("gamma_signal"),
    )


def market_put_call(chain: DataFrame, index_ticker: str) -> DataFrame:
    """Daily put/call volume ratio of one index's nearest-expiry chain; NULL when no calls."""
    rows = chain.where(F.col("ticker") == index_ticker)
    vol_ok = is_present("volume")
    sums = rows.groupBy("snapshot_date").agg(
        F.coalesce(F.sum(F.when((F.col("side") == "put") & vol_ok, F.col("volume"))),
                   F.lit(0.0)).alias("puts"),
        F.coalesce(F.sum(F.when((F.col("side") == "call") & vol_ok, F.col("volume"))),
                   F.lit(0.0)).alias("calls"))
    return sums.select(F.col("snapshot_date").alias("date"),
                       ratio_or("puts", "calls", None).alias("put_call_ratio"))
