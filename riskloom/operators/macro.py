"""Macro features: volatility index, treasury yields, dollar proxy, regimes.

As-of lookups ("latest value on or before day d") are range lookups.  Rather than
pairing every day with every observation, each observation is expanded only over
the days on which it is the answer, ``explode(sequence(start, end))``, and then
equi-joined on the day.  The expansion is linear in the calendar span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import rules

# Treasury series and the output column each feeds.
YIELD_SERIES = {"DGS2": "treasury_2y", "DGS5": "treasury_5y", "DGS10": "treasury_10y"}
# How many of the newest observations are searched for a parseable value.
YIELD_LOOKBACK_OBS = 10
# A volatility-index close stays current for 30 days.
VIX_MAX_AGE_DAYS = 30

# A yield value is a plain decimal number; '.', '' and other text are missing.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def weekday_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per Monday-to-Friday date in [start, end], holidays kept."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
        .alias("date"))
    return days.where(F.dayofweek("date").between(2, 6))


def _day_range(start: Column, stop_exclusive: Column) -> Column:
    """Days in [start, stop); empty when stop <= start."""
    last = F.date_sub(stop_exclusive, 1)
    return F.when(last >= start, F.sequence(start, last)).otherwise(F.array().cast("array<date>"))


def with_next_date(series: DataFrame) -> DataFrame:
    """Adds ``_next``: the series' next date after each row's date (NULL for the last).

    Rows are ordered within their year (a window partitioned by year); a row that
    is last in its year takes the first date of the next year holding data, from a
    table with one row per year, the only part ordered as a whole.
    """
    yearly = series.withColumn("_year", F.year("date"))
    in_year = F.lead("date").over(Window.partitionBy("_year").orderBy("date"))
    firsts = yearly.groupBy("_year").agg(F.min("date").alias("_first"))
    later = Window.orderBy("_year").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select("_year", F.min("_first").over(later).alias("_after"))
    return (yearly.withColumn("_next", in_year)
            .join(F.broadcast(following), "_year")
            .withColumn("_next", F.coalesce("_next", "_after"))
            .drop("_year", "_after"))


def asof_expand(series: DataFrame, value_cols: list[str], calendar_end: Column,
                max_age_days: int | None = None) -> DataFrame:
    """Expand a (date, values...) series to (day, values...) for every day it is current.

    A row is current from its date until the next row's date, until the calendar
    end, and (if given) for at most ``max_age_days`` days.  ``series`` must hold
    one row per date.
    """
    stop = F.least(F.coalesce(F.col("_next"), calendar_end), calendar_end)
    if max_age_days is not None:
        stop = F.least(stop, F.date_add("date", max_age_days))
    return (with_next_date(series).withColumn("_stop", stop)
            .select(F.explode(_day_range(F.col("date"), F.col("_stop"))).alias("day"), *value_cols))


def point_in_time_yields(observations: DataFrame, calendar: DataFrame,
                         calendar_end: dt.date | str) -> DataFrame:
    """2, 5 and 10-year yields per calendar day as they were known on that day.

    For day d and each series: an observation exists if obs_date <= d and one of
    its rows has realtime_start <= d; its value is that of the row with the
    greatest such realtime_start.  Among the 10 existing observations with the
    newest obs_date, the first whose value parses as a decimal is the answer
    (NULL if none of them does).

    Each version of an observation is expanded over the days on which it is
    current and could still rank among the 10 newest: at most until 10 newer
    observations exist.  That bounds the expansion to about ten observations per
    day, however long the history.
    """
    end_excl = F.date_add(F.lit(str(calendar_end)).cast("date"), 1)
    obs = (observations.where(F.col("series_id").isin(*YIELD_SERIES))
           .dropDuplicates(["series_id", "obs_date", "realtime_start"]))
    by_version = Window.partitionBy("series_id", "obs_date").orderBy("realtime_start")
    versions = (obs
                .withColumn("_from", F.greatest("obs_date", "realtime_start"))
                .withColumn("_to", F.lead(F.greatest("obs_date", "realtime_start")).over(by_version))
                .withColumn("_exists", F.min(F.greatest("obs_date", "realtime_start"))
                            .over(Window.partitionBy("series_id", "obs_date"))))
    # An observation leaves the top 10 no later than when the next 10 observations
    # (by obs_date) all exist.
    per_obs = versions.select("series_id", "obs_date", "_exists").distinct()
    ten_newer = Window.partitionBy("series_id").orderBy("obs_date").rowsBetween(1, YIELD_LOOKBACK_OBS)
    horizon = per_obs.select(
        "series_id", "obs_date",
        F.when(F.count("_exists").over(ten_newer) == YIELD_LOOKBACK_OBS,
               F.max("_exists").over(ten_newer)).alias("_gone"))
    spans = versions.join(horizon, ["series_id", "obs_date"])
    stop = F.least(F.coalesce("_to", end_excl), F.coalesce("_gone", end_excl), end_excl)
    parsed = F.when(F.col("value").rlike(DECIMAL_TEXT), F.trim("value").cast("double"))
    daily = spans.select(
        "series_id", "obs_date", parsed.alias("num"),
        F.explode(_day_range(F.col("_from"), stop)).alias("date"))
    daily = daily.join(calendar.select("date"), "date", "left_semi")
    newest = Window.partitionBy("series_id", "date").orderBy(F.col("obs_date").desc())
    top = daily.withColumn("_rank", F.row_number().over(newest)).where(
        F.col("_rank") <= YIELD_LOOKBACK_OBS)
    first_ok = (top.where(F.col("num").isNotNull()).groupBy("series_id", "date")
                .agg(F.min_by("num", "_rank").alias("num")))
    wide = (first_ok.groupBy("date").pivot("series_id", list(YIELD_SERIES)).agg(F.first("num")))
    out = calendar.select("date").join(wide, "date", "left")
    return out.select("date", *[F.col(s).cast("double").alias(c) for s, c in YIELD_SERIES.items()])


def with_regime(df: DataFrame) -> DataFrame:
    """Adds yield_curve_slope and market_regime from vix and the 2y/10y yields."""
    return (df.withColumn("yield_curve_slope",
                          rules.yield_curve_slope("treasury_2y", "treasury_10y"))
            .withColumn("market_regime", rules.market_regime("vix", "yield_curve_slope")))


def macro_snapshot(calendar: DataFrame, calendar_end: dt.date | str,
                   vix: DataFrame | None, yields: DataFrame,
                   dollar: DataFrame | None, put_call: DataFrame | None) -> DataFrame:
    """One macro row per calendar day.

    vix: the latest close within the last 30 days; yields: point in time; dollar
    index: the latest value on or before the day; put/call: that day's only.  A
    feed passed as ``None`` is down and leaves its columns NULL.
    """
    end_excl = F.date_add(F.lit(str(calendar_end)).cast("date"), 1)
    out = calendar.select("date").join(yields, "date", "left")
    if vix is not None:
        vix_days = asof_expand(vix.select("date", "vix"), ["vix"], end_excl, VIX_MAX_AGE_DAYS)
        out = out.join(vix_days.withColumnRenamed("day", "date"), "date", "left")
    else:
        out = out.withColumn("vix", F.lit(None).cast("double"))
    if dollar is not None:
        dollar_days = asof_expand(dollar.select("date", "dollar_index"), ["dollar_index"], end_excl)
        out = out.join(dollar_days.withColumnRenamed("day", "date"), "date", "left")
    else:
        out = out.withColumn("dollar_index", F.lit(None).cast("double"))
    if put_call is not None:
        out = out.join(put_call.select("date", "put_call_ratio"), "date", "left")
    else:
        out = out.withColumn("put_call_ratio", F.lit(None).cast("double"))
    out = with_regime(out)
    return out.select("date", "vix", "treasury_2y", "treasury_5y", "treasury_10y",
                      "yield_curve_slope", "dollar_index", "put_call_ratio", "market_regime")


def history_regimes(history: DataFrame) -> DataFrame:
    """Macro history export with slope, inversion flag and a rule-derived regime.

    Repeated dates are identical rows and count once.  The stored label is kept
    as ``stored_regime`` but not used.
    """
    rows = history.dropDuplicates(["date"])
    slope = rules.yield_curve_slope("treasury_2y", "treasury_10y")
    return rows.select(
        "date", "vix", slope.alias("yield_curve_slope"),
        (slope < 0).alias("inverted"),
        rules.market_regime("vix", slope).alias("market_regime"),
        rules.regime_code(rules.market_regime("vix", slope)).alias("market_regime_encoded"),
        F.col("market_regime").alias("stored_regime"),
        "treasury_2y", "treasury_10y", "dollar_index", "put_call_ratio")
