"""News sentiment: model text, logits, scores, daily aggregates.

The three-class text model's output is a logits array (negative, neutral,
positive).  Scores, labels and daily aggregates are native expressions; the
model itself runs in an iterator Pandas UDF that loads it once per Python
worker and scores Arrow batches of texts (see ``model_logits``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.functions import rules

# The model reads at most 500 characters: the title, '. ', then the description.
MODEL_TEXT_CHARS = 500
# Daily summary bands: above 0.2 bullish, below -0.2 bearish, in between neutral.
DAILY_BAND = 0.2


def model_text(title: str | Column = "title", description: str | Column = "description") -> Column:
    """title + '. ' + description when the description is non-empty, else the title; 500 chars."""
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    joined = F.when(d.isNotNull() & (F.length(d) > 0), F.concat(t, F.lit(". "), d)).otherwise(t)
    return F.substring(joined, 1, MODEL_TEXT_CHARS)


def scores(logits_rows: DataFrame) -> DataFrame:
    """Adds negative/neutral/positive_prob, sentiment_score and confidence from ``logits``."""
    neg, neu, pos = rules.softmax3("logits")
    return (logits_rows
            .withColumn("negative_prob", neg).withColumn("neutral_prob", neu)
            .withColumn("positive_prob", pos)
            .withColumn("sentiment_score", F.col("positive_prob") - F.col("negative_prob"))
            .withColumn("confidence", F.greatest("negative_prob", "neutral_prob", "positive_prob")))


def usable(logits_rows: DataFrame) -> DataFrame:
    return logits_rows.where(rules.logits_usable("logits"))


def first_usable_output(logits_rows: DataFrame) -> DataFrame:
    """Per url: the usable model row with the earliest scored_at, then smallest model_tag."""
    first = F.min(F.struct("scored_at", "model_tag", "logits"))
    return (usable(logits_rows).groupBy("url").agg(first.alias("w"))
            .select("url", F.col("w.scored_at").alias("scored_at"),
                    F.col("w.model_tag").alias("model_tag"), F.col("w.logits").alias("logits")))


SCORE_COLUMNS = ("news_id", "url", "sentiment_score", "positive_prob", "neutral_prob",
                 "negative_prob", "confidence")


def score_articles(articles: DataFrame, logits_rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One sentiment row per article that has a usable model output, with the article columns in ``carry``."""
    out = first_usable_output(logits_rows)
    return scores(articles.select("news_id", "url", *carry).join(out, "url", "inner")).select(*SCORE_COLUMNS, *carry)


def unscored(articles: DataFrame, scored_urls: DataFrame) -> DataFrame:
    """Articles whose url is not among ``scored_urls`` (exact text)."""
    return articles.join(scored_urls.select("url"), "url", "left_anti")


def scoring_outcomes(articles: DataFrame, logits_rows: DataFrame) -> DataFrame:
    """Per article url: has_output (any model row) and has_usable (a usable row)."""
    per_url = logits_rows.groupBy("url").agg(
        F.max(rules.logits_usable("logits")).alias("has_usable"))
    return (articles.select("url").join(per_url, "url", "left")
            .select("url", F.col("has_usable").isNotNull().alias("has_output"),
                    F.coalesce("has_usable", F.lit(False)).alias("has_usable")))


def _daily(scored: DataFrame, articles: DataFrame | None) -> DataFrame:
    """Scores with their publication day; ``articles`` adds ticker and published_at to stored scores."""
    rows = scored
    if articles is not None:
        rows = scored.select("url", "sentiment_score", "confidence").join(
            articles.select("url", "ticker", "published_at"), "url", "inner")
    return rows.where(F.col("published_at").isNotNull()).withColumn(
        "date", F.to_date("published_at"))


def daily_summary(scored: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Per (ticker, publication day): count, mean score and confidence, bands at +-0.2."""
    s = F.col("sentiment_score")
    return _daily(scored, articles).groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("num_articles"),
        F.avg(s).alias("avg_sentiment"), F.avg("confidence").alias("avg_confidence"),
        F.count_if(s > DAILY_BAND).alias("bullish_count"),
        F.count_if(s < -DAILY_BAND).alias("bearish_count"),
        F.count_if((s >= -DAILY_BAND) & (s <= DAILY_BAND)).alias("neutral_count"))


def daily_features(scored: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Model features per (ticker, day): mean score, count, mean confidence, signs at 0."""
    s = F.col("sentiment_score")
    return _daily(scored, articles).groupBy("ticker", "date").agg(
        F.avg(s).alias("sentiment_score"),
        F.count(F.lit(1)).alias("num_articles"),
        F.avg("confidence").alias("sentiment_confidence"),
        F.count_if(s > 0).alias("bullish_articles"),
        F.count_if(s < 0).alias("bearish_articles"))


def overall_summary(scored: DataFrame) -> DataFrame:
    """One row (only when non-empty): count, mean/min/max score, mean confidence."""
    s = F.col("sentiment_score")
    return (scored.agg(F.count(F.lit(1)).alias("total_articles"), F.avg(s).alias("avg_sentiment"),
                       F.min(s).alias("min_sentiment"), F.max(s).alias("max_sentiment"),
                       F.avg("confidence").alias("avg_confidence"))
            .where(F.col("total_articles") > 0))


# --------------------------------------------------------------------------- model

class KeywordScorer:
    """A small transparent scorer: counts of positive and negative market words.

    It stands in where no trained text model is deployed.  Its logits are
    (negatives, 0.5, positives) word counts; it is not a trained classifier.
    """

    # Word stems counted as positive and negative market language.
    POSITIVE = ("beat", "gain", "rally", "surge", "jump", "upgrade", "strong", "record",
                "growth", "buyback", "rise", "positive", "higher", "outperform")
    NEGATIVE = ("miss", "loss", "slide", "sink", "drop", "downgrade", "weak", "probe",
                "recall", "lawsuit", "fall", "negative", "lower", "tumble", "restatement")

    def __init__(self) -> None:
        self._pos = re.compile(r"\b(" + "|".join(self.POSITIVE) + r")", re.IGNORECASE)
        self._neg = re.compile(r"\b(" + "|".join(self.NEGATIVE) + r")", re.IGNORECASE)

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, t in enumerate(texts):
            out[i] = (len(self._neg.findall(t)), 0.5, len(self._pos.findall(t)))
        return out


def model_logits(texts: Column, model_factory: Callable[[], Callable] = KeywordScorer) -> Column:
    """Logits array per text from a model loaded once per Python worker.

    ``model_factory()`` returns a callable mapping a list of texts to an (n, 3)
    array of logits (negative, neutral, positive).  A failing batch is retried
    row by row, so one bad text yields a NULL only for its own row.
    """
    @pandas_udf("array<double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts_batch in batches:
            items = texts_batch.fillna("").tolist()
            try:
                arr = np.asarray(model(items), dtype="float64")
                rows = [list(r) for r in arr]
            except Exception:
                rows = []
                for t in items:
                    try:
                        rows.append(list(np.asarray(model([t]), dtype="float64")[0]))
                    except Exception:
                        rows.append(None)
            yield pd.Series(rows)

    return infer(texts)
