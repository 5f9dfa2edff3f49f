"""The model's jobs with few trees, and reports that follow from stored tables, against plain Python."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.features import FEATURES
from riskloom.plans import audit, indicators, macro, options, training
from riskloom.sources import keyed_table


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return training.load_training_set(spark, small_dir)


@pytest.fixture(scope="module")
def trained(spark, rows):
    return training.train_and_register(spark, rows, maxIter=3)


def _r2(truth, guess):
    return 1 - ((truth - guess) ** 2).sum() / ((truth - truth.mean()) ** 2).sum()


def test_saved_model_is_found_again_and_scores_all_rows(spark, rows, trained):
    again = training.train_and_register(spark, rows, reuse=True, maxIter=3)
    assert again.version == trained.version
    scored = again.load().transform(rows).toPandas()
    got = training.all_rows_r2(again).first()
    assert got.n == len(scored) and got.r2 == pytest.approx(_r2(scored.var_95, scored.prediction))


def test_forecasts_are_stored_once(spark, rows, trained):
    newest = training.newest_features(rows)
    first = training.store_forecasts(spark, trained, newest).toPandas()
    again = training.store_forecasts(spark, trained, newest).toPandas()
    assert len(first) == len(again) == rows.select("ticker").distinct().count()
    assert np.isfinite(first.forecast_var_95).all()


def test_forecast_joins_the_features_once(spark, small_dir, trained, monkeypatch):
    join, joins = training.feature_join, []
    monkeypatch.setattr(training, "feature_join", lambda *a: joins.append(join(*a)) or joins[-1])
    monkeypatch.setattr(training, "train_and_register", lambda *_, **__: trained)
    got = {r.ticker: r for r in training.forecast_next_day_var(spark, small_dir).collect()}
    assert len(joins) == 1 and not joins[0].is_cached
    newest = joins[0].groupBy("ticker").agg(F.max("date").alias("date")).collect()
    assert {t: r.date for t, r in got.items()} == {r.ticker: r.date for r in newest}


def test_audit_grows_folds_beside_the_saved_model(spark, small_dir, rows, monkeypatch):
    both = threading.Barrier(2, timeout=60)
    fold_fits, saved_fit = training.cross_validated, training.train_and_register
    monkeypatch.setattr(training, "load_training_set", lambda *_: rows)
    monkeypatch.setattr(training, "cross_validated", lambda *a: both.wait() < 2 and fold_fits(*a, maxIter=2))
    monkeypatch.setattr(training, "train_and_register", lambda *a, **k: both.wait() < 2 and saved_fit(*a, **k, maxIter=2))
    got = training.check_overfitting(spark, small_dir).first()
    scores = [r.r2 for r in fold_fits(spark, rows, maxIter=2).collect()]
    assert (got.cv_mean, got.cv_std) == pytest.approx((np.mean(scores), np.std(scores)))


def test_folds_cover_all_rows(spark, rows):
    n = rows.count()
    got = training.cross_validated(spark, rows, folds=3, maxIter=1).toPandas().sort_values("fold")
    assert got.n_test.tolist() == [len(part) for part in np.array_split(np.arange(n), 3)]
    assert (got.n_train + got.n_test == n).all() and (got.r2 < 1).all()


def test_options_report_order(spark, small_dir):
    got = options.options_report(spark, small_dir).toPandas().sort_values("position")
    table = options.options_table(spark, small_dir).toPandas().sort_values("ticker")
    table = table.sort_values("date", ascending=False, kind="stable")
    assert got.position.tolist() == list(range(1, len(table) + 1))
    assert got.ticker.tolist() == table.ticker.tolist()
    assert got.gamma_exposure.to_numpy() == pytest.approx(table.gamma_exposure.to_numpy(), abs=5.01e-4)


def test_latest_macro_rows(spark, small_dir):
    got = macro.latest_macro_rows(spark, small_dir).toPandas()
    assert [str(d) for d in got.date] == ["2025-12-31", "2025-12-30", "2025-12-29", "2025-12-26", "2025-12-25"]


def test_suspicious_features(spark, small_dir, rows):
    spread = rows.toPandas()[list(FEATURES)].std()
    got = {r.feature for r in audit.suspicious_features(spark, small_dir).collect()}
    assert got == set(spread[spread > 100].index)


def test_macro_history_wins_over_computed_rows(spark, small_dir):
    got = macro_by_date(training.macro_history_union(spark, small_dir))
    history = macro_by_date(macro.macro_history_regimes(spark, small_dir))
    computed = macro_by_date(macro.macro_rows(spark, small_dir))
    assert got == {**computed, **history}


def macro_by_date(frame):
    return {r.date: (r.vix, r.yield_curve_slope) for r in frame.collect()}


def test_stale_indicator_rows_are_revised_on_request(spark, small_dir, scratch):
    path = f"{scratch}/indicators"
    current = indicators.indicator_table(spark, small_dir).where("date >= '2025-11-01'").checkpoint()
    late = F.col("date") == "2025-12-01"
    indicators.store_indicators(spark, current.withColumn("atr", F.when(late, -1.0).otherwise(F.col("atr"))), path)
    found = indicators.late_revisions(spark, current, path).collect()
    assert len(found) == current.where(late).count() > 0
    assert {(str(r.date), r.changed_columns, r.stored_atr) for r in found} == {("2025-12-01", 1, -1.0)}
    assert sorted(indicators.late_revisions(spark, current, path, revise=True).collect()) == sorted(found)
    assert indicators.late_revisions(spark, current, path).count() == 0
    assert keyed_table.read_if_exists(spark, path).count() == current.count()
