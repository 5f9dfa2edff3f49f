"""Stored jobs: reruns change nothing, upserts replace whole rows, exports read back."""

import os

import pandas as pd
from pyspark.sql import functions as F

from riskloom.plans import indicators, macro, options
from riskloom.sources.exports import PRICE_HISTORY_SCHEMA, read_csv_history


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_indicator_table_is_first_wins(spark, small_dir, scratch):
    path = os.path.join(scratch, "ind")
    first = _sorted(indicators.build_technical_indicators(spark, small_dir, table_path=path),
                    ["ticker", "date"])
    again = _sorted(indicators.build_technical_indicators(spark, small_dir, table_path=path),
                    ["ticker", "date"])
    pd.testing.assert_frame_equal(first, again)
    want = _sorted(indicators.indicator_table(spark, small_dir), ["ticker", "date"])
    pd.testing.assert_frame_equal(first, want)


def test_price_export_round_trip(spark, small_dir, scratch):
    path = os.path.join(scratch, "export")
    rows = macro.backfill_price_history(spark, small_dir, form="six_month", export_path=path)
    back = read_csv_history(spark, path, PRICE_HISTORY_SCHEMA)
    assert back.where(F.col("open").isNotNull()).count() == 0
    left = _sorted(rows, ["ticker", "date"])
    right = _sorted(back, ["ticker", "date"])
    pd.testing.assert_frame_equal(left, right, check_dtype=False)
    assert left.date.min() >= pd.Timestamp("2025-07-04").date()
    assert left.date.max() < pd.Timestamp("2025-12-31").date()


def test_macro_calendar_export(spark, small_dir, scratch):
    out = macro.backfill_macro_calendar(spark, small_dir, export_path=os.path.join(scratch, "cal")).toPandas()
    assert out.date.min() == pd.Timestamp("2021-01-01").date()
    assert out.set_index("date").loc[pd.Timestamp("2025-12-31").date(), "vix"] == 18.0
    assert len(out) == len(pd.bdate_range("2021-01-01", "2025-12-31"))
