"""The training set, summary and profiles recomposed in pandas from their component jobs."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.features import FEATURES
from riskloom.plans import audit, indicators, options, sentiment, training


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    tech = training.technical_history_union(spark, small_dir).toPandas()
    sent = sentiment.sentiment_features(spark, small_dir).toPandas()
    mac = training.macro_history_union(spark, small_dir).toPandas()
    opt = options.options_table(spark, small_dir).toPandas()
    return tech, sent, mac, opt


def _compose(tech, sent, mac, opt):
    o = opt.rename(columns={"put_call_ratio": "options_put_call_ratio"})
    o["gamma_signal_encoded"] = o.gamma_signal.map({"Bullish": 1, "Neutral": 0}).fillna(-1)
    base = tech.drop(columns=["source"])
    out = (base.merge(sent, on=["ticker", "date"], how="left")
           .merge(mac.drop(columns=["source"]), on="date", how="left")
           .merge(o[["ticker", "date", "gamma_exposure", "iv_rank", "options_put_call_ratio",
                     "put_skew", "gamma_signal_encoded"]], on=["ticker", "date"], how="left"))
    return out[["ticker", "date", *FEATURES]]


def test_feature_join_composition(spark, small_dir, parts):
    want = _compose(*parts).sort_values(["ticker", "date"]).reset_index(drop=True)
    got = training.feature_join(spark, small_dir).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(got) == len(want) == len(parts[0])
    for c in FEATURES:
        a, b = got[c].astype(float), want[c].astype(float)
        assert ((a.isna() & b.isna()) | np.isclose(a, b, rtol=1e-12, atol=0)).all(), c


def test_training_set_composition(spark, small_dir, parts):
    joined = _compose(*parts).sort_values(["ticker", "date"]).reset_index(drop=True)
    joined["next_return"] = joined.groupby("ticker").returns_1d.shift(-1)
    labelled = joined[joined.next_return.notna()].copy()
    labelled["var_95"] = -1.645 * (labelled.next_return.abs() * math.sqrt(252))
    filled = labelled.groupby("ticker")[list(FEATURES)].ffill().fillna(0.0)
    want = pd.concat([labelled[["ticker", "date"]], filled, labelled[["var_95"]]], axis=1)
    got = training.build_training_set(spark, small_dir).toPandas()
    assert list(got.columns) == ["ticker", "date", *FEATURES, "var_95"]
    got = got.sort_values(["ticker", "date"]).reset_index(drop=True)
    want = want.sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(got) == len(want)
    for c in [*FEATURES, "var_95"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-12, atol=0), c


def _round_half_away(x, places):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_indicator_summary(spark, small_dir):
    rows = indicators.indicator_table(spark, small_dir).toPandas()
    got = indicators.indicator_summary(spark, small_dir).toPandas().set_index("ticker")
    assert got.index.tolist() == sorted(got.index.tolist())
    for ticker, g in rows.groupby("ticker"):
        r = got.loc[ticker]
        assert r.row_count == len(g)
        for col, src, places in (("avg_rsi", "rsi_14", 2), ("avg_atr", "atr", 2),
                                 ("avg_volatility", "volatility_20d", 4), ("avg_return", "returns_1d", 4)):
            mean = g[src].mean()
            want = _round_half_away(float(mean), places) if not pd.isna(mean) else None
            assert (want is None and pd.isna(r[col])) or r[col] == pytest.approx(want, abs=1e-9), (ticker, col)


def test_profiles(spark, small_dir):
    ts = training.build_training_set(spark, small_dir).toPandas()
    prof = audit.profile_training_set(spark, small_dir).toPandas().set_index("feature")
    assert sorted(prof.index) == sorted(FEATURES)
    for c in FEATURES:
        v = ts[c].astype(float)
        finite = v[np.isfinite(v)]
        assert prof.loc[c, "rows"] == len(v) and prof.loc[c, "missing"] == v.isna().sum()
        assert prof.loc[c, "min_value"] == finite.min() and prof.loc[c, "max_value"] == finite.max()
        assert prof.loc[c, "variance"] == pytest.approx(finite.var(ddof=1), rel=1e-9)
        assert prof.loc[c, "suspicious"] == (finite.std(ddof=1) > 100)
    top = audit.top_variance_features(spark, small_dir).toPandas().sort_values("rank")
    var = {c: ts[c].astype(float).var(ddof=1) for c in FEATURES}
    order = sorted(FEATURES, key=lambda c: (-var[c], c))[:10]
    assert top.feature.tolist() == order
    target = audit.target_profile(spark, small_dir).first()
    assert target.n == len(ts) and target.std == pytest.approx(ts.var_95.std(ddof=1), rel=1e-9)
    matrix = audit.feature_profile(spark, small_dir).first()
    assert (matrix.n_rows, matrix.n_features, matrix.double_columns, matrix.integer_columns) == (len(ts), 26, 26, 0)


def test_single_pass_union_equals_two_pass(spark, data_root):
    import os
    from riskloom.operators import features as feat
    from riskloom.operators import indicators as ind
    from riskloom.sources.tables import PRICE_HISTORY, read_table
    odd = os.path.join(data_root, "odd")
    history = ind.technical_indicators(feat.history_bars(read_table(spark, odd, PRICE_HISTORY)))
    table = indicators.indicator_table(spark, odd)
    want = feat.technical_union(history, table).toPandas()
    got = training.technical_rows(spark, odd).toPandas()
    key = ["ticker", "date"]
    want = want.sort_values(key).reset_index(drop=True)[got.columns]
    got = got.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-12)
    assert set(got.source) == {"history", "table"}
