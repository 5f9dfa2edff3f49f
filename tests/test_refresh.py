"""Nightly refresh: in two steps it stores what one full run gives, and a rerun changes nothing."""

import datetime as dt
import os

import pytest

from riskloom.plans import refresh, training
from riskloom.sources.tables import MACRO_HISTORY, PRICE_HISTORY, read_history

START, CUT, END = dt.date(2021, 1, 4), dt.date(2025, 12, 1), dt.date(2025, 12, 31)


def _rows(frame):
    return frame.select(*training.TRAINING_COLUMNS).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)


def test_training_from_stored_tables(spark, small_dir, scratch):
    tables = refresh.FeatureTables.under(scratch)
    first = refresh.refresh_features(spark, small_dir, tables, START, CUT - dt.timedelta(days=1))
    second = refresh.refresh_features(spark, small_dir, tables, CUT, END)
    assert first["indicators"] > 0 and first["sentiment"] > 0
    assert second["indicators"] == second["sentiment"] == 0 and second["options"] > 0 and second["macro"] == 23
    stored = _rows(refresh.stored_training_rows(spark, small_dir, tables))
    fresh = _rows(training.training_frame(spark, small_dir))
    assert stored[["ticker", "date"]].equals(fresh[["ticker", "date"]])
    for name in training.TRAINING_COLUMNS[2:]:
        assert stored[name].to_numpy() == pytest.approx(fresh[name].to_numpy(), rel=1e-9, abs=1e-9), name
    refresh.refresh_features(spark, small_dir, tables, CUT, END)
    assert _rows(refresh.stored_training_rows(spark, small_dir, tables)).equals(stored)


def test_absent_history_reads_as_empty(spark, small_dir, scratch):
    for name in (PRICE_HISTORY, MACRO_HISTORY):
        absent = read_history(spark, os.path.join(scratch, "nothing"), name)
        assert absent.count() == 0 and absent.dtypes == read_history(spark, small_dir, name).dtypes
