"""Nightly run over the stored feature tables, and training from them.

Each table keeps its own rule: indicator and sentiment rows are added once and never
revised, options and macro rows are replaced from a given day on.  The training set is
then joined from what is stored, so days already computed are not computed again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import indicators as ind
from riskloom.operators import macro as mac
from riskloom.operators import options as opt
from riskloom.operators import sentiment as sent
from riskloom.plans import indicators as indicator_plans
from riskloom.plans import macro as macro_plans
from riskloom.plans import options as options_plans
from riskloom.plans import sentiment as sentiment_plans
from riskloom.sources import versioned_table
from riskloom.sources.tables import MACRO_HISTORY, OPTION_CONTRACTS, PRICE_HISTORY, read_history, read_table


@dataclass(frozen=True)
class FeatureTables:
    """Paths of the four stored feature tables."""

    indicators: str
    sentiment: str
    options: str
    macro: str

    @classmethod
    def under(cls, folder: str) -> FeatureTables:
        return cls(f"{folder}/silver_technical_indicators", f"{folder}/silver_news_sentiment",
                   f"{folder}/silver_options_gamma", f"{folder}/silver_macro_features")


def refresh_features(spark: SparkSession, data_dir: str, tables: FeatureTables, since: dt.date,
                     until: dt.date) -> dict[str, int]:
    """Add what landed since the last run to the stored tables; return the rows written to each.

    Indicator rows are added for every (ticker, date) not stored yet, late bars of old days
    included, and articles are scored once.  Options and macro rows are written for the days
    from ``since`` to ``until``.  A second run on the same input changes nothing.
    """
    bars = indicator_plans.store_indicators(spark, indicator_plans.indicator_table(spark, data_dir), tables.indicators)
    news = sentiment_plans.score_backlog(spark, sentiment_plans.load_articles(spark, data_dir),
                                         sentiment_plans.load_logits(spark, data_dir), tables.sentiment)
    contracts = read_table(spark, data_dir, OPTION_CONTRACTS).where(F.col("snapshot_date").between(since, until))
    chains = options_plans.store_options(
        spark, opt.options_positioning(opt.nearest_expiry_chain(contracts)), tables.options)
    days = macro_plans.store_macro(spark, macro_plans.macro_rows(spark, data_dir, since, until), tables.macro)
    return {"indicators": bars["inserted"], "sentiment": news["scored"],
            "options": chains["offered"], "macro": days["offered"]}


def stored_training_rows(spark: SparkSession, data_dir: str, tables: FeatureTables) -> DataFrame:
    """Training rows (with label_date) from the stored tables; history exports win on shared keys.

    An absent history export counts as empty.
    """
    history = ind.technical_indicators(feat.history_bars(read_history(spark, data_dir, PRICE_HISTORY)))
    technical = feat.technical_sources(history, spark.read.parquet(tables.indicators))
    sentiment = sent.daily_features(spark.read.parquet(tables.sentiment),
                                    sentiment_plans.load_articles(spark, data_dir))
    macro = feat.macro_union(mac.history_regimes(read_history(spark, data_dir, MACRO_HISTORY)),
                             versioned_table.read(spark, tables.macro))
    return feat.training_rows(feat.join_features(technical, sentiment, macro, versioned_table.read(spark, tables.options)))
