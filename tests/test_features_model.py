"""Feature table laws (no look-ahead, per-ticker fill, clipping), splits, folds and the model."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskloom.operators import features as feat
from riskloom.operators import indicators as ind


def _joined(spark, seed=1, tickers=("A", "B"), days=40, holes=0.3):
    # Random feature rows made up for the test, with holes.
    rng = np.random.default_rng(seed)
    rows = []
    for t in tickers:
        for d in range(days):
            vals = [None if rng.random() < holes else float(rng.normal()) for _ in feat.FEATURES]
            rows.append((t, dt.date(2024, 1, 1) + dt.timedelta(days=d), *vals))
    schema = "ticker string, date date, " + ", ".join(f"{c} double" for c in feat.FEATURES)
    return spark.createDataFrame(rows, schema)


def test_forward_fill_stays_within_ticker(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 2), None),
            ("B", dt.date(2024, 1, 1), None), ("B", dt.date(2024, 1, 3), 5.0),
            ("B", dt.date(2024, 1, 4), None)]
    df = spark.createDataFrame(rows, "ticker string, date date, x double")
    got = {(r.ticker, r.date.day): r.x for r in feat.forward_fill(df, {"x"}).collect()}
    assert got == {("A", 1): 1.0, ("A", 2): 1.0, ("B", 1): None, ("B", 3): 5.0, ("B", 4): 5.0}


def test_training_rows_have_no_look_ahead(spark):
    base = _joined(spark, seed=3)
    cut = dt.date(2024, 1, 20)
    changed = base.select("ticker", "date", *[
        F.when(F.col("date") > F.lit(cut), F.lit(42.0)).otherwise(F.col(c)).alias(c)
        for c in feat.FEATURES])
    a = feat.training_rows(base).where(F.col("date") <= F.lit(cut)).drop("var_95", "label_date")
    b = feat.training_rows(changed).where(F.col("date") <= F.lit(cut)).drop("var_95", "label_date")
    # Whether day t has a label depends on day t+1; the features of shared rows may not.
    keys = ["ticker", "date"]
    both = a.join(b.select(*keys), keys, "left_semi")
    pa_, pb = (x.join(both.select(*keys), keys, "left_semi").toPandas()
               .sort_values(keys).reset_index(drop=True) for x in (a, b))
    assert len(pa_) > 20
    pd.testing.assert_frame_equal(pa_, pb)
    assert pa_[list(feat.FEATURES)].notna().all().all()


def test_indicators_have_no_look_ahead(spark):
    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), 100 + i % 7 + i / 3, 0.0, 0.0)
            for i in range(60)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double, high double, low double")
    bars = bars.withColumn("high", F.col("close") + 1).withColumn("low", F.col("close") - 1)
    later = bars.withColumn("close", F.when(F.col("date") > F.lit(dt.date(2024, 2, 1)), F.lit(1.0))
                            .otherwise(F.col("close")))
    cut = F.col("date") <= F.lit(dt.date(2024, 2, 1))
    a = ind.technical_indicators(bars).where(cut).toPandas().sort_values("date").reset_index(drop=True)
    b = ind.technical_indicators(later).where(cut).toPandas().sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_clip_is_idempotent_and_keeps_nulls(spark):
    df = spark.createDataFrame([(12.0, -11.0, None, 50.0)], "vix double, macd double, atr double, var_95 double")
    once = feat.clip_columns(df, ["vix", "macd", "atr"])
    twice = feat.clip_columns(once, ["vix", "macd", "atr"])
    assert once.collect() == twice.collect() == [(10.0, -10.0, None, 50.0)]


def test_date_split_drops_overlapping_labels(spark):
    rows = [("A", dt.date(2025, 6, 27), dt.date(2025, 6, 30)), ("A", dt.date(2025, 6, 30), dt.date(2025, 7, 1)),
            ("A", dt.date(2025, 7, 1), dt.date(2025, 7, 2))]
    df = spark.createDataFrame(rows, "ticker string, date date, label_date date")
    got = {r.date.day: r.split for r in feat.date_split(df, "2025-07-01").collect()}
    assert got == {27: "train", 1: "test"}


def test_backfill_option_and_random_split(spark):
    rows = [("A", dt.date(2024, 1, d), x) for d, x in ((1, None), (2, None), (3, 4.0), (4, None))]
    df = spark.createDataFrame(rows, "ticker string, date date, x double")
    filled = {r.date.day: r.x for r in feat.forward_fill(df, {"x"}, backfill=True).collect()}
    assert filled == {1: 4.0, 2: 4.0, 3: 4.0, 4: 4.0}
    many = spark.range(20000).select(F.lit("T").alias("ticker"),
                                     F.date_add(F.lit(dt.date(2000, 1, 1)), F.col("id").cast("int")).alias("date"))
    a = feat.random_split(many).groupBy("split").count().collect()
    share = {r.split: r["count"] for r in a}["test"] / 20000
    assert 0.18 < share < 0.22
    b = feat.random_split(many.repartition(7))
    assert b.join(feat.random_split(many), ["ticker", "date", "split"]).count() == 20000
