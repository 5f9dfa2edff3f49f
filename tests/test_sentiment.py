"""Sentiment: model text, softmax laws, labels, daily bands and the scoring run report."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions import rules
from riskloom.operators import sentiment as sent
from riskloom.plans import sentiment as plans


def test_model_text(spark):
    # Made-up headlines; the last title holds characters outside the basic plane.
    rows = [("T", ""), ("T", "D"), ("  T", None), (None, "D"), ("\U0001F600" * 300, "x" * 300)]
    df = spark.createDataFrame(rows, "title string, description string")
    got = [r[0] for r in df.select(sent.model_text()).collect()]
    assert got[:4] == ["T", "T. D", "  T", None]
    assert len(got[4]) == 500 and got[4].startswith("\U0001F600")


def test_softmax_laws(spark):
    rows = [([1.0, 2.0, 3.0],), ([1001.0, 1002.0, 1003.0],), ([0.0, 0.0, 0.0],),
            ([-5.0, float("nan"), 1.0],), ([700.0, -700.0, 0.0],)]
    df = spark.createDataFrame(rows, "logits array<double>")
    out = sent.scores(df).collect()
    for r in (out[0], out[1], out[2], out[4]):
        total = r.negative_prob + r.neutral_prob + r.positive_prob
        assert total == pytest.approx(1.0)
        assert -1 <= r.sentiment_score <= 1 and r.confidence >= 1 / 3 - 1e-12
    assert out[0].positive_prob == pytest.approx(out[1].positive_prob)
    assert out[3].negative_prob is None and out[3].sentiment_score is None
    assert out[2].confidence == pytest.approx(1 / 3)


def test_label_ties_go_to_earlier_class(spark):
    rows = [([1.0, 1.0, 0.0],), ([0.0, 2.0, 2.0],), ([0.0, 1.0, 3.0],), ([2.0, 2.0, 2.0],)]
    df = spark.createDataFrame(rows, "logits array<double>")
    got = [r[0] for r in df.select(rules.argmax_label("logits")).collect()]
    assert got == ["Negative", "Neutral", "Positive", "Negative"]


def test_daily_bands(spark):
    import datetime as dt
    scored = spark.createDataFrame([("u1", 0.2, 0.5), ("u2", -0.2, 0.5), ("u3", 0.0, 0.5)],
                                   "url string, sentiment_score double, confidence double")
    articles = spark.createDataFrame(
        [(u, "T", dt.datetime(2025, 1, 2, 10)) for u in ("u1", "u2", "u3")],
        "url string, ticker string, published_at timestamp")
    summary = sent.daily_summary(scored, articles).first()
    assert (summary.bullish_count, summary.bearish_count, summary.neutral_count) == (0, 0, 3)
    feats = sent.daily_features(scored, articles).first()
    assert (feats.bullish_articles, feats.bearish_articles, feats.num_articles) == (1, 1, 3)


def test_run_report_law_and_no_rescoring(spark, odd_dir):
    articles = plans.load_articles(spark, odd_dir)
    logits = plans.load_logits(spark, odd_dir)
    from riskloom.session import run_folder
    path = f"{run_folder(spark, 'test_sentiment')}/scores"
    first = plans.score_backlog(spark, articles, logits, path)
    assert first["offered"] == articles.count()
    assert first["offered"] == first["scored"] + first["failed"] + first["no_output"]
    second = plans.score_backlog(spark, articles, logits, path)
    assert second["scored"] == 0
    stored = spark.read.parquet(path)
    assert stored.count() == first["scored"] == stored.select("url").distinct().count()


def test_scoring_stream_scores_nothing_twice(spark, odd_dir, scratch):
    tables = plans.ScoringTables(*(f"{scratch}/{name}" for name in ("scores", "failures", "reports", "checkpoint")))
    articles, logits = plans.load_articles(spark, odd_dir).checkpoint(), plans.load_logits(spark, odd_dir)
    early = F.xxhash64("url") % 2 == 0
    for part in (articles.where(early), articles.where(~early), articles.limit(0)):
        part.write.mode("append").parquet(f"{scratch}/news")
        plans.score_stream(spark.readStream.schema(articles.schema).parquet(f"{scratch}/news"), logits, tables)
    scores, want = (t.orderBy("url").collect() for t in (
        spark.read.parquet(tables.scores), sent.score_articles(articles, logits)))
    assert scores == want
    totals = spark.read.json(tables.reports).agg(*(F.sum(n) for n in ("offered", "scored", "failed", "no_output"))).first()
    assert totals[0] == articles.count() == sum(totals[1:]) and totals[1] == len(want)
    failures = spark.read.parquet(tables.failures)
    assert failures.count() == totals[2] > 0 and failures.where("text is null").count() == 0


def test_keyword_model_runs_per_batch(spark):
    texts = spark.createDataFrame([("Shares rally after a buyback",), ("Stock sinks on probe",), (None,)],
                                  "text string")
    got = [r[0] for r in texts.select(sent.model_logits(F.col("text"))).collect()]
    assert got[0][2] > got[0][0] and got[1][0] > got[1][2] and got[2] == [0.0, 0.5, 0.0]


def test_failing_model_rows_are_isolated(spark):
    class Picky:
        def __call__(self, texts):
            if any(t == "bad" for t in texts):
                raise ValueError("cannot score")
            return [[0.0, 1.0, 2.0] for _ in texts]

    texts = spark.createDataFrame([("good",), ("bad",), ("fine",)], "text string").coalesce(1)
    got = [r[0] for r in texts.select(sent.model_logits(F.col("text"), Picky)).collect()]
    assert got[0] == [0.0, 1.0, 2.0] and got[1] is None and got[2] == [0.0, 1.0, 2.0]
    assert all(math.isfinite(x) for x in got[0])
