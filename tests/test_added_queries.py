"""Monitoring queries: reject counts, yield revisions and model drift against plain Python."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import macro, sentiment


def test_yield_revisions(spark, odd_dir):
    got = macro.yield_revisions(spark, odd_dir).toPandas()
    obs = pd.read_parquet(f"{odd_dir}/yield_observations.parquet").drop_duplicates(
        ["series_id", "obs_date", "realtime_start"])
    want = []
    for (series, od), g in obs.sort_values("realtime_start").groupby(["series_id", "obs_date"]):
        values = g.value.tolist()
        starts = g.realtime_start.tolist()
        for prev, cur, start in zip(values, values[1:], starts[1:]):
            if prev != cur:
                want.append((series, od, prev, cur, (start - od).days))
    have = sorted((r.series_id, r.obs_date, r.previous_value, r.revised_value, r.days_after)
                  for r in got.itertuples())
    assert have == sorted(want)
    num = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")
    for r in got.itertuples():
        if num.match(r.previous_value) and num.match(r.revised_value):
            assert r.change == pytest.approx(float(r.revised_value) - float(r.previous_value))
        else:
            assert pd.isna(r.change)


def test_logit_model_drift(spark, odd_dir):
    got = sentiment.logit_model_drift(spark, odd_dir).toPandas()
    logits = pd.read_parquet(f"{odd_dir}/article_logits.parquet")
    ok = logits[logits.logits.map(lambda l: l is not None and len(l) == 3
                                  and not any(math.isnan(x) for x in l))]
    ok = ok.sort_values(["url", "scored_at", "model_tag"])
    want = 0
    for _, g in ok.groupby("url"):
        want += len(g) - 1
    assert len(got) == want and want > 0
    for r in got.itertuples():
        assert r.label_flipped == (r.earlier_label != r.later_label)
        assert r.score_change == pytest.approx(r.later_score - r.earlier_score)
        assert np.isfinite(r.later_score)
