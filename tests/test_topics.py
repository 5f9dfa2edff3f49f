"""Topic decoding, validation and first-arrival inserts against plain-Python versions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import topics
from riskloom.sources.tables import TOPIC_MESSAGES, read_table
from tests import plain_rules as ref


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    return pd.read_parquet(f"{odd_dir}/topic_messages.parquet")


def test_decode_matches_python_json(spark, odd_dir, landed):
    got = topics.decode_records(read_table(spark, odd_dir, TOPIC_MESSAGES)).toPandas()
    got = got.set_index(["topic", "partition", "offset"]).sort_index()
    for row in landed.itertuples():
        o = ref.parse_object(row.value)
        g = got.loc[(row.topic, row.partition, row.offset)]
        assert bool(g.parsed) == (o is not None)
        if o is None:
            assert pd.isna(g.field_count) and g.ticker is None
        else:
            assert int(g.field_count) == len(o)
            want = o.get("ticker") if isinstance(o.get("ticker"), str) else None
            assert g.ticker == want


def test_bar_reasons_match_python(spark, odd_dir, landed):
    got = topics.bar_events(read_table(spark, odd_dir, TOPIC_MESSAGES)).toPandas()
    got = got.set_index(["partition", "offset"])
    bars = landed[landed.topic == "market-data"]
    assert len(got) == len(bars)
    reasons = set()
    for row in bars.itertuples():
        want = ref.bar_reason(row.value)
        have = got.loc[(row.partition, row.offset), "reject_reason"]
        assert have == want, (row.value, have, want)
        reasons.add(want)
    # the odd tables reach every rule
    assert {"bad_json", "missing_field", "missing_ticker", "bad_date", "missing_price",
            "bad_volume", "too_long", None} <= reasons


def test_news_reasons_match_python(spark, odd_dir, landed):
    got = topics.news_events(read_table(spark, odd_dir, TOPIC_MESSAGES)).toPandas()
    got = got.set_index(["partition", "offset"])
    news = landed[landed.topic == "news-ingestion"]
    for row in news.itertuples():
        want = ref.news_reason(row.value)
        g = got.loc[(row.partition, row.offset)]
        assert g.reject_reason == want, (row.value, g.reject_reason, want)
        o = ref.parse_object(row.value)
        if want is None:
            wc = ref.wall_clock(o["published_at"])
            assert (pd.isna(g.published_at) and wc is None) or g.published_at == pd.Timestamp(wc)


def test_bronze_bars_first_arrival(spark, odd_dir, landed):
    got = topics.bronze_bar_rows(read_table(spark, odd_dir, TOPIC_MESSAGES)).toPandas()
    bars = landed[landed.topic == "market-data"].sort_values(["ts", "partition", "offset"])
    want = {}
    for row in bars.itertuples():
        if ref.bar_reason(row.value) is not None:
            continue
        o = ref.parse_object(row.value)
        want.setdefault((o["ticker"], o["date"]), o)
    assert len(got) == len(want)
    for r in got.itertuples():
        o = want[(r.ticker, r.date.isoformat())]
        assert (r.open, r.high, r.low, r.close, r.volume) == (o["open"], o["high"], o["low"],
                                                            o["close"], o["volume"])


def test_bronze_news_first_arrival_across_tickers(spark, odd_dir, landed):
    got = topics.bronze_news_rows(read_table(spark, odd_dir, TOPIC_MESSAGES)).toPandas()
    news = landed[landed.topic == "news-ingestion"].sort_values(["ts", "partition", "offset"])
    want = {}
    for row in news.itertuples():
        if ref.news_reason(row.value) is not None:
            continue
        o = ref.parse_object(row.value)
        want.setdefault(o["url"], o)
    assert len(got) == len(want)
    assert got.news_id.is_unique
    for r in got.itertuples():
        assert r.ticker == want[r.url]["ticker"] and r.title == want[r.url]["title"]


def test_made_up_records(spark):
    # Records made up for the test: a quoted close, a NaN close, a float volume,
    # an impossible date, a long ticker and a truncated object.
    rows = [
        ("market-data", 0, 1, '{"ticker":"AB","date":"2025-01-02","open":1,"high":1,"low":1,"close":"1.5","volume":3,"ingested_at":"x"}'),
        ("market-data", 0, 2, '{"ticker":"AB","date":"2025-01-02","open":1,"high":1,"low":1,"close":NaN,"volume":3,"ingested_at":"x"}'),
        ("market-data", 0, 3, '{"ticker":"AB","date":"2025-01-02","open":1,"high":1,"low":1,"close":2,"volume":3.5,"ingested_at":"x"}'),
        ("market-data", 0, 4, '{"ticker":"AB","date":"2025-02-30","open":1,"high":1,"low":1,"close":2,"volume":3,"ingested_at":"x"}'),
        ("market-data", 0, 5, '{"ticker":"ABCDEFGHIJK","date":"2025-01-02","open":1,"high":1,"low":1,"close":2,"volume":3,"ingested_at":"x"}'),
        ("market-data", 0, 6, '{"ticker":"AB","date":"2025-01-02","open":1,'),
        ("market-data", 0, 7, '{"ticker":"AB","date":"2025-01-02","open":1,"high":1,"low":1,"close":2,"volume":3,"ingested_at":"2025-01-02T10:00:00"}'),
    ]
    df = spark.createDataFrame(
        [(t, p, o, dt.datetime(2025, 1, 2), v) for t, p, o, v in rows],
        "topic string, partition int, offset bigint, ts timestamp, value string")
    got = {r.offset: r.reject_reason for r in topics.bar_events(df).collect()}
    assert got == {1: "missing_price", 2: "missing_price", 3: "bad_volume", 4: "bad_date",
                   5: "too_long", 6: "bad_json", 7: None}


def test_only_one_complete_object_parses(spark):
    # Made-up records around one valid object.
    good = ['{"a": 1}', ' {"a": 1}\n\t', '{"a": {"b": [1, "}"]}}', '{"a": NaN}']
    bad = ['{"a": 1}{"a": 2}', '{"a": 1} junk}', '{"a": 1}}', "{'a': 1}", '{"a": 1', '[1]', 'null', '', '{"a": 1},{"a": 2}', None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = [r["ok"] for r in rows.select(topics.parse_object(F.col("value"), "map<string,variant>").isNotNull().alias("ok")).collect()]
    assert parsed == [True] * len(good) + [False] * len(bad)
