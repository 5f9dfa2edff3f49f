"""Event study, bar reconciliation, feature drift and newest features against plain Python."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import diagnostics
from riskloom.operators import options as chains
from riskloom.operators.features import FEATURES
from riskloom.plans import indicators, options, risk, sentiment, training


def test_kupiec_statistic(spark):
    rows = spark.createDataFrame([(0, 100), (5, 100), (10, 100), (4, 4)], "x long, n long")
    got = [r[0] for r in rows.select(risk.kupiec_statistic(F.col("x"), F.col("n"))).collect()]
    assert got == pytest.approx([10.258659, 0.0, 4.130844, 23.965858], abs=1e-6)


def test_dollar_gamma_of_a_worked_contract(spark):
    value = risk.dollar_gamma(F.lit(100.0), F.lit(100.0), F.lit(0.2), F.lit(73), F.lit(10.0))
    assert spark.range(1).select(value).first()[0] == pytest.approx(4455.852209, abs=1e-6)


def test_portfolio_var_takes_the_worst_of_the_past_only(spark):
    start = dt.date(2024, 1, 1)
    returns = [0.001 * ((7 * i) % 41 - 20) for i in range(60)]
    rows = [(start + dt.timedelta(days=i), r) for i, r in enumerate(returns)]
    got = risk.historical_var(spark.createDataFrame(rows, "date date, portfolio_return double"), 50).orderBy("date").collect()
    for i, row in enumerate(got):
        if i < 50:
            assert (row.var_95, row.expected_shortfall, row.breach) == (None, None, None)
        else:
            worst = sorted(returns[i - 50:i])[:3]
            assert row.var_95 == -worst[2] and row.expected_shortfall == pytest.approx(-sum(worst) / 3)
            assert row.expected_shortfall >= row.var_95 and row.breach == (returns[i] < worst[2])


def test_volatility_ranks_of_a_short_history(spark):
    days = [("A", dt.date(2024, 1, d), iv) for d, iv in ((1, 0.2), (2, 0.4), (3, 0.3))] + [("A", dt.date(2025, 1, 1), 0.3)]
    got = options.implied_volatility_ranks(spark.createDataFrame(days, "ticker string, date date, call_iv double"))
    ranks = [(r.days, r.iv_rank, r.iv_percentile) for r in got.orderBy("date").collect()]
    assert ranks[0] == (1, None, None) and ranks[1] == (2, 100.0, 100.0)
    assert ranks[2] == pytest.approx((3, 50.0, 50.0)) and ranks[3] == (2, None, 0.0)


def test_event_study_matches_a_loop_over_events(spark, small_dir):
    got = {(r.label, r.horizon): r for r in risk.sentiment_event_study(spark, small_dir).collect()}
    bars = indicators.load_bars(spark, small_dir).select("ticker", "date", "close").toPandas()
    series = {t: g.sort_values("date") for t, g in bars.groupby("ticker")}
    index = dict(zip(series["IXF"].date, series["IXF"].close))
    want = {}
    for e in sentiment.daily_sentiment(spark, small_dir).toPandas().itertuples():
        if e.ticker == "IXF" or e.ticker not in series:
            continue
        label = "Bullish" if e.avg_sentiment > 0.2 else "Bearish" if e.avg_sentiment < -0.2 else "Neutral"
        dates, closes = series[e.ticker].date.tolist(), series[e.ticker].close.tolist()
        start = next((i for i, d in enumerate(dates) if d >= e.date), None)
        if start is None or (dates[start] - e.date).days > 7:
            continue
        for h in range(1, 6):
            if start + h < len(dates) and closes[start] and index.get(dates[start]) and dates[start + h] in index:
                move = closes[start + h] / closes[start] - index[dates[start + h]] / index[dates[start]]
                want.setdefault((label, h), []).append(move)
    assert want and got.keys() == want.keys()
    for key, moves in want.items():
        assert got[key].events == len(moves)
        assert got[key].mean_abnormal_return == pytest.approx(np.mean(moves), abs=1e-12)
        assert got[key].positive_share == pytest.approx(np.mean(np.array(moves) > 0))


def test_distribution_shift(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"split": ["train"] * 300 + ["test"] * 200, "same": 1.0, "apart": [0.0] * 300 + [1.0] * 200,
                          "mixed": np.round(rng.normal(size=500), 1)})
    got = {r.feature: r for r in diagnostics.distribution_shift(
        spark.createDataFrame(frame), ["same", "apart", "mixed"]).collect()}
    train, test = frame.mixed[:300].to_numpy(), frame.mixed[300:].to_numpy()
    distance = max(abs((train <= v).mean() - (test <= v).mean()) for v in frame.mixed)
    assert (got["same"].ks, got["apart"].ks) == (0.0, 1.0)
    assert got["mixed"].ks == pytest.approx(distance) and got["mixed"].test_mean == pytest.approx(test.mean())
    alone = diagnostics.distribution_shift(spark.createDataFrame(frame[:300]), ["mixed"]).first()
    assert (alone.train_rows, alone.test_rows, alone.test_mean, alone.ks) == (300, 0, None, None)
    empty = diagnostics.distribution_shift(spark.createDataFrame(frame).limit(0), ["mixed"]).first()
    assert (empty.train_rows, empty.train_mean, empty.ks) == (0, None, None)


def test_newest_features_carry_the_last_known_value(spark):
    other = ", ".join(f"{c} double" for c in FEATURES[2:])
    blank = (None,) * len(FEATURES[2:])
    rows = spark.createDataFrame([("A", dt.date(2025, 1, 1), 5.0, None, *blank), ("A", dt.date(2025, 1, 2), None, None, *blank),
                                  ("B", dt.date(2024, 1, 1), 7.0, 8.0, *blank)],
                                 f"ticker string, date date, {FEATURES[0]} double, {FEATURES[1]} double, {other}")
    got = {r.ticker: tuple(r)[1:5] for r in training.newest_features(rows).collect()}
    assert got == {"A": (dt.date(2025, 1, 2), 5.0, 0.0, 0.0), "B": (dt.date(2024, 1, 1), 7.0, 8.0, 0.0)}


def test_chains_are_dealt_by_their_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(chains, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr(
        "concat('T', id % 50) AS ticker", "date_add(DATE'2025-01-01', cast(id % 40 AS int)) AS snapshot_date",
        "id % 2000 AS contract_symbol", "timestamp_seconds(1 + id % 2000 % 3) AS fetched_at")
    chain = chains.latest_chain(rows)
    held = chain.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert chain.rdd.getNumPartitions() >= 40 and held.max() < 400
    last = {}
    for r in rows.distinct().collect():
        last.setdefault((r.ticker, r.snapshot_date), []).append(r)
    want = [r for group in last.values() for r in group if r.fetched_at == max(x.fetched_at for x in group)]
    assert sorted(chain.collect()) == sorted(want)


def test_distribution_shift_finds_the_value_inside_a_range(spark, monkeypatch):
    monkeypatch.setattr(diagnostics, "VALUE_RANGES", 5)
    rng = np.random.default_rng(8)
    train, test = rng.normal(size=700), rng.normal(0.3, 1.2, size=400)
    train[::50], test[::9] = np.nan, np.inf
    values = [*map(float, train), *map(float, test)]
    rows = [("train" if i < 700 else "test", None if i % 31 == 0 else v) for i, v in enumerate(values)]
    got = diagnostics.distribution_shift(spark.createDataFrame(rows, "split string, x double"), ["x"]).first()
    # NULL comes before all numbers, NaN after them.
    order = [(0, 0.0) if v is None else (2, 0.0) if np.isnan(v) else (1, v) for _, v in rows]
    share = [lambda at, part=part: sum(v <= at for v in part) / len(part) for part in (order[:700], order[700:])]
    assert got.ks == pytest.approx(max(abs(share[0](v) - share[1](v)) for v in order), abs=1e-12)
    assert (got.train_rows, got.test_rows) == (700, 400)
