"""Macro snapshots and option positioning against brute-force versions and boundary cases."""

import datetime as dt
import re

import pandas as pd
import pytest

from riskloom.functions import rules
from riskloom.operators import macro as mac
from riskloom.operators import options as opt
from riskloom.plans import macro as macro_plans

NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")


def _yields_by_brute_force(obs: pd.DataFrame, days):
    obs = obs.drop_duplicates(["series_id", "obs_date", "realtime_start"])
    out = {}
    for series, g in obs.groupby("series_id"):
        versions = {}
        for r in g.itertuples():
            versions.setdefault(r.obs_date, []).append((r.realtime_start, r.value))
        dates = sorted(versions, reverse=True)
        for d in days:
            seen, answer = 0, None
            for od in dates:
                if od > d:
                    continue
                known = [v for v in versions[od] if v[0] <= d]
                if not known:
                    continue
                seen += 1
                value = max(known)[1]
                if NUM.match(value):
                    answer = float(value)
                    break
                if seen == 10:
                    break
            out[(series, d)] = answer
    return out


def test_point_in_time_yields_brute_force(spark, odd_dir):
    got = macro_plans.latest_yields(spark, odd_dir).toPandas()
    obs = pd.read_parquet(f"{odd_dir}/yield_observations.parquet")
    obs = obs[obs.series_id.isin(["DGS2", "DGS5", "DGS10"])]
    days = sorted(got.date.tolist())
    assert len(days) == len(set(days)) == len(pd.bdate_range("2021-01-04", "2025-12-31"))
    want = _yields_by_brute_force(obs, days)
    cols = {"DGS2": "treasury_2y", "DGS5": "treasury_5y", "DGS10": "treasury_10y"}
    g = got.set_index("date")
    for (series, d), value in want.items():
        have = g.loc[d, cols[series]]
        assert (value is None and pd.isna(have)) or have == pytest.approx(value), (series, d)


def test_yield_lookback_boundaries(spark):
    # Made-up observations: newest first '.', 'x', '4.1' gives 4.1; ten '.' then '4.1' gives NULL.
    day = dt.date(2024, 3, 1)
    rows = []
    for series, values in (("DGS2", [".", "x", "4.1"]), ("DGS10", ["."] * 10 + ["4.1"])):
        for k, v in enumerate(values):
            od = day - dt.timedelta(days=k)
            rows.append((series, od, v, od))
    obs = spark.createDataFrame(rows, "series_id string, obs_date date, value string, realtime_start date")
    cal = spark.createDataFrame([(day,)], "date date")
    r = mac.point_in_time_yields(obs, cal, day).first()
    assert r.treasury_2y == 4.1 and r.treasury_10y is None and r.treasury_5y is None


def test_snapshot_lookups_brute_force(spark, odd_dir):
    got = macro_plans.macro_rows(spark, odd_dir).toPandas().set_index("date")
    vix = macro_plans.vix_series(spark, odd_dir).toPandas().set_index("date")["vix"].to_dict()
    dollar = macro_plans.dollar_index_series(spark, odd_dir).toPandas().set_index("date")["dollar_index"].to_dict()
    vdates, ddates = sorted(vix), sorted(dollar)
    for d, row in got.iterrows():
        recent = [x for x in vdates if d - dt.timedelta(days=30) < x <= d]
        want_vix = vix[recent[-1]] if recent else None
        assert (want_vix is None and pd.isna(row.vix)) or row.vix == want_vix, d
        earlier = [x for x in ddates if x <= d]
        want_dollar = dollar[earlier[-1]] if earlier else None
        assert (want_dollar is None and pd.isna(row.dollar_index)) or row.dollar_index == want_dollar
        slope = row.treasury_10y - row.treasury_2y
        assert (pd.isna(slope) and pd.isna(row.yield_curve_slope)) or row.yield_curve_slope == pytest.approx(slope)


@pytest.mark.parametrize("vix,slope,want", [
    (25.0, 0.0, "Neutral"), (15.0, -0.5, "Neutral"), (None, None, "Neutral"),
    (14.0, -0.6, "Risk-Off"), (14.0, None, "Risk-On"), (26.0, None, "Risk-Off")])
def test_regime_rules(spark, vix, slope, want):
    df = spark.createDataFrame([(vix, slope)], "vix double, slope double")
    assert df.select(rules.market_regime("vix", "slope")).first()[0] == want


def test_regime_and_signal_codes(spark):
    df = spark.createDataFrame([("Risk-On",), ("Neutral",), ("Risk-Off",), (None,)], "r string")
    assert [r[0] for r in df.select(rules.regime_code("r")).collect()] == [1, 0, -1, -1]
    df = spark.createDataFrame([("Bullish",), ("Neutral",), ("Bearish",), (None,)], "s string")
    assert [r[0] for r in df.select(rules.signal_code("s")).collect()] == [1, 0, -1, -1]


def test_dollar_index_and_iv_rank(spark):
    df = spark.createDataFrame([(28.0, 0.05), (20.0, 0.24), (21.0, 0.50), (22.0, None)],
                               "close double, iv double")
    out = df.select(rules.dollar_index("close"), rules.iv_rank("iv")).collect()
    assert [r[0] for r in out] == [130.0, 90.0, 95.0, 100.0]
    assert [r[1] for r in out][:3] == [0.0, pytest.approx(50.0), 100.0] and out[3][1] is None


@pytest.mark.parametrize("g,level", [(0.5, "Long"), (0.1, "Neutral"), (-0.1, "Neutral"),
                                     (-0.5, "Short"), (0.51, "Extreme Long"), (-0.51, "Extreme Short")])
def test_gamma_levels(spark, g, level):
    assert spark.createDataFrame([(g,)], "g double").select(rules.gamma_level("g")).first()[0] == level


def _chain(spark, rows):
    # A one-chain snapshot made up for the test.
    base = dt.datetime(2025, 7, 1, 16)
    data = [("T", dt.date(2025, 7, 1), f"C{i}", dt.date(2025, 7, 4), side, 10.0, 1.0, vol, 1.0, iv, base)
            for i, (side, vol, iv) in enumerate(rows)]
    return spark.createDataFrame(data, "ticker string, snapshot_date date, contract_symbol string, "
                                       "expiry date, side string, strike double, last_price double, "
                                       "volume double, open_interest double, implied_volatility double, "
                                       "fetched_at timestamp")


def test_options_worked_example(spark):
    # calls (100, 0.4), (NULL, 0.2); put (50, 0.3)
    chain = opt.nearest_expiry_chain(_chain(spark, [("call", 100.0, 0.4), ("call", None, 0.2),
                                                    ("put", 50.0, 0.3)]))
    r = opt.options_positioning(chain).first()
    assert r.put_call_ratio == 0.5 and r.put_skew == pytest.approx(0.0)
    assert r.gamma_exposure == pytest.approx(1 / 6) and r.iv_rank == pytest.approx(68.75)
    assert (r.gamma_level, r.gamma_signal, r.puts_volume, r.calls_volume) == ("Long", "Bullish", 50, 100)


def test_no_call_volume(spark):
    chain = opt.nearest_expiry_chain(_chain(spark, [("call", float("nan"), 0.2), ("put", 50.0, 0.3)]))
    assert opt.chain_stats(chain).first().put_call_ratio == 0.0
    market = opt.market_put_call(chain, "T").first()
    assert market.put_call_ratio is None


def test_side_without_iv(spark):
    chain = opt.nearest_expiry_chain(_chain(spark, [("call", 10.0, None), ("put", 5.0, 0.3)]))
    r = opt.chain_stats(chain).first()
    assert r.call_iv is None and r.put_skew is None and r.put_iv == pytest.approx(0.3)
    only_puts = opt.chain_stats(opt.nearest_expiry_chain(_chain(spark, [("put", 5.0, 0.3)]))).first()
    assert only_puts.call_iv == 0.0


def test_latest_fetch_and_nearest_expiry(spark):
    base = dt.datetime(2025, 7, 1, 16)
    later = base + dt.timedelta(hours=2)
    rows = [("T", dt.date(2025, 7, 1), "A", dt.date(2025, 7, 4), "call", 1.0, 1.0, 5.0, 1.0, 0.2, base),
            ("T", dt.date(2025, 7, 1), "B", dt.date(2025, 7, 11), "call", 1.0, 1.0, 7.0, 1.0, 0.2, later),
            ("T", dt.date(2025, 7, 1), "C", dt.date(2025, 7, 18), "put", 1.0, 1.0, 9.0, 1.0, 0.2, later),
            ("T", dt.date(2025, 7, 1), "B", dt.date(2025, 7, 11), "call", 1.0, 1.0, 7.0, 1.0, 0.2, later)]
    df = spark.createDataFrame(rows, "ticker string, snapshot_date date, contract_symbol string, "
                                     "expiry date, side string, strike double, last_price double, "
                                     "volume double, open_interest double, implied_volatility double, "
                                     "fetched_at timestamp")
    got = opt.nearest_expiry_chain(df).collect()
    assert [r.contract_symbol for r in got] == ["B"]
