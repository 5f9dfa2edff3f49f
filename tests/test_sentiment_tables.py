"""Sentiment tables against a plain-Python build of bronze news and model outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import sentiment as plans
from tests import plain_rules as ref


@pytest.fixture(scope="module")
def bronze(odd_dir):
    t = pd.read_parquet(f"{odd_dir}/topic_messages.parquet")
    t = t[t.topic == "news-ingestion"].sort_values(["ts", "partition", "offset"])
    out = {}
    for r in t.itertuples():
        if ref.news_reason(r.value) is None:
            o = ref.parse_object(r.value)
            out.setdefault(o["url"], (o["ticker"], ref.wall_clock(o["published_at"])))
    return out


@pytest.fixture(scope="module")
def outputs(odd_dir):
    logits = pd.read_parquet(f"{odd_dir}/article_logits.parquet")
    usable = {}
    any_row = set()
    for r in logits.sort_values(["scored_at", "model_tag"]).itertuples():
        any_row.add(r.url)
        ok = r.logits is not None and len(r.logits) == 3 and not any(math.isnan(x) for x in r.logits)
        if ok:
            usable.setdefault(r.url, list(r.logits))
    return usable, any_row


def _score(l):
    e = np.exp(np.array(l) - max(l))
    p = e / e.sum()
    return p[2] - p[0], p.max()


def test_stored_scores_use_earliest_usable_row(spark, odd_dir, bronze, outputs):
    usable, _ = outputs
    got = plans.score_news_sentiment(spark, odd_dir).toPandas().set_index("url")
    want = {u: _score(usable[u]) for u in bronze if u in usable}
    assert set(got.index) == set(want)
    for u, (s, c) in want.items():
        assert got.loc[u, "sentiment_score"] == pytest.approx(s, abs=1e-12)
        assert got.loc[u, "confidence"] == pytest.approx(c, abs=1e-12)


def test_unscored_and_batch(spark, odd_dir, bronze, outputs):
    usable, _ = outputs
    got = plans.unscored_articles(spark, odd_dir).toPandas()
    want = {u for u in bronze if u not in usable}
    assert set(got.url) == want
    batch = plans.scoring_batch(spark, odd_dir).toPandas().sort_values("rank")
    order = sorted(want, key=lambda u: (bronze[u][1] is not None,
                                        -(bronze[u][1].timestamp() if bronze[u][1] else 0),
                                        u.encode()))
    assert batch.url.tolist() == order[:32]
    assert batch["rank"].tolist() == list(range(1, min(32, len(order)) + 1))


def test_daily_tables(spark, odd_dir, bronze, outputs):
    usable, _ = outputs
    rows = []
    for u, (ticker, published) in bronze.items():
        if u in usable and published is not None:
            s, c = _score(usable[u])
            rows.append((ticker, published.date(), s, c))
    df = pd.DataFrame(rows, columns=["ticker", "date", "s", "c"])
    want = df.groupby(["ticker", "date"]).agg(
        n=("s", "size"), avg=("s", "mean"), conf=("c", "mean"),
        bull=("s", lambda x: (x > 0.2).sum()), bear=("s", lambda x: (x < -0.2).sum()),
        pos=("s", lambda x: (x > 0).sum()), neg=("s", lambda x: (x < 0).sum()))
    daily = plans.daily_sentiment(spark, odd_dir).toPandas().set_index(["ticker", "date"])
    feats = plans.sentiment_features(spark, odd_dir).toPandas().set_index(["ticker", "date"])
    assert len(daily) == len(feats) == len(want)
    for key, w in want.iterrows():
        d, f = daily.loc[key], feats.loc[key]
        assert d.num_articles == w.n == f.num_articles
        assert d.avg_sentiment == pytest.approx(w.avg) and f.sentiment_confidence == pytest.approx(w.conf)
        assert d.bullish_count == w.bull and d.bearish_count == w.bear
        assert d.neutral_count == w.n - w.bull - w.bear
        assert f.bullish_articles == w.pos and f.bearish_articles == w.neg
    summary = plans.sentiment_summary(spark, odd_dir).first()
    scores = [_score(usable[u])[0] for u in bronze if u in usable]
    assert summary.total_articles == len(scores)
    assert summary.max_sentiment == pytest.approx(max(scores))


def test_run_stats(spark, odd_dir, bronze, outputs):
    usable, any_row = outputs
    r = plans.sentiment_run_stats(spark, odd_dir).first()
    assert r.offered == len(bronze)
    assert r.scored == sum(u in usable for u in bronze)
    assert r.no_output == sum(u not in any_row for u in bronze)
    assert r.failed == sum(u in any_row and u not in usable for u in bronze)
