"""Toxicity scores from two Kneser-Ney word models.

One model is estimated from toxic, one from ordinary labelled documents.  A word that a class
has rarely seen takes its chance from the word's first letters, and those from counts shared
by both classes and gathered over the whole corpus, so endings never seen before still count.
A text's score is the difference of its two log-likelihoods per word.  Only words that the
toxic model makes clearly likelier enter it: differences below the margin reflect the mix of
languages and subjects in the labelled rows.  A logistic curve turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import draw, fold, read_table

SAMPLE_ROWS = 20_000  # labelled documents of each class that the models are fitted on
THRESHOLD = 0.7
DISCOUNT = 2.0
MARGIN = 2.5
STEM_LETTERS = 4
EXTRA_WORDS = 20  # added to a text's length, so that one word does not decide a short text
USUAL_CURVE = (100.0, -2.5)  # slope and intercept as fitted on thousands of examples
WORDS = re.compile(r"[^\W\d_]+")
_UNLABELLED, _ORDINARY, _TOXIC = -1, 0, 1


def _words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, word, n): occurrences of each stem in any text (part -1), and for labelled
    texts in how many each word occurs."""
    def rows(part: int, counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array([part] * len(counts), pa.int32()), "word": pa.array(counts, pa.string()),
                                "n": pa.array(counts.values(), pa.int64())})

    stems: Counter = Counter()
    for batch in batches:
        parts: dict[int, Counter] = {_ORDINARY: Counter(), _TOXIC: Counter()}
        for text, part in zip(batch["text"].to_pylist(), batch["part"].to_pylist()):
            words = _words(text)
            stems.update(word[:STEM_LETTERS] for word in words)
            if part != _UNLABELLED:
                parts[part].update(set(words))
        for part, counts in parts.items():
            yield rows(part, counts)
    yield rows(_UNLABELLED, stems)


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood ratios (toxic to ordinary) of words and stems from their counts.

    Takes the rows of ``_count_words`` summed over the corpus; returns word (null for a
    stem's own row, which holds for words never seen), stem and ratio.
    """
    held = F.lit(DISCOUNT)
    stem = F.substring("word", 1, STEM_LETTERS).alias("stem")
    shared = counts.filter(F.col("part") == _UNLABELLED).select(F.col("word").alias("stem"), F.col("n").alias("seen"))
    words = (counts.filter(F.col("part") != _UNLABELLED).groupBy("word", stem)
             .agg(*(F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"n{part}") for part in (0, 1))))
    stems = words.groupBy("stem").agg(F.count("*").alias("types"), *(F.count_if(F.col(f"n{c}") > 0).alias(f"v{c}") for c in (0, 1)))
    size = (words.agg(*(f(c).alias(f"{name}{c}") for c in (0, 1) for name, f in (
                ("words", lambda c: F.sum(f"n{c}")), ("rest", lambda c: F.sum(F.least(held, F.col(f"n{c}")))))))
            .first())
    kinds = stems.agg(*(f(c).alias(f"{name}{c}") for c in (0, 1) for name, f in (
        ("types", lambda c: F.sum(f"v{c}")), ("rest", lambda c: F.sum(F.least(held, F.col(f"v{c}"))))))).first()
    total = shared.agg(F.sum("seen")).first()[0]

    def stem_chance(c: int) -> Column:
        """Chance that a word new to the class has this stem, times the weight of new words."""
        chance = (F.greatest(F.col(f"v{c}") - held, F.lit(0.0)) + kinds[f"rest{c}"] * F.col("seen") / total) / kinds[f"types{c}"]
        return chance * float(size[f"rest{c}"] / size[f"words{c}"])

    def word_chance(c: int) -> Column:
        return F.greatest(F.col(f"n{c}") - held, F.lit(0.0)) / size[f"words{c}"] + F.col(f"new{c}") / F.col("types")

    stems = stems.join(shared, "stem").withColumns({f"new{c}": stem_chance(c) for c in (0, 1)})
    own = stems.select(F.lit(None).cast("string").alias("word"), "stem", F.log(F.col("new1") / F.col("new0")).alias("ratio"))
    return own.union(words.join(stems, "stem").select("word", "stem", F.log(word_chance(1) / word_chance(0)).alias("ratio")))


class Lexicon(dict):
    """Log-ratio of each word; words never seen take their stem's, small ratios are 0."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]) -> None:
        super().__init__(words)
        self.stems = stems

    def __missing__(self, word: str) -> float:
        return self.stems.get(word[:STEM_LETTERS], 0.0)

    def rate(self, text: str | None) -> float:
        """Log-likelihood difference per word of a text; 0 without words."""
        words = _words(text)
        return sum(map(self.__getitem__, words)) / (len(words) + EXTRA_WORDS)


def _rate(tables: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(*tables.value)
        for texts in batches:
            yield texts.map(lexicon.rate).astype(float)

    return rate


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a ridge-penalised logistic curve, by Newton steps.

    Both classes weigh the same, so the curve crosses one half midway between them.
    """
    scale = float(x.std()) or 1.0
    rows, weights = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ ((p - y) * share) + penalty * weights
        curve = (rows * (p * (1 - p) * share)[:, None]).T @ rows + penalty * np.eye(2)
        weights -= np.linalg.solve(curve, slope)
    return float(weights[0] / scale), float(weights[1])


def fit_curve(rates: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The logistic curve of held-out examples.

    A few examples may lack a class, or happen to rate toxic texts lower than ordinary ones.  Such a
    curve would reject everything, so ``USUAL_CURVE`` takes its place.
    """
    if len(np.unique(toxic)) == 2:
        slope, intercept = fit_logistic(rates, toxic)
        if slope > 0:
            return slope, intercept
    return USUAL_CURVE


def fit_scorer(spark: SparkSession, docs: DataFrame, labels: DataFrame,
               sample_rows: int = SAMPLE_ROWS) -> Callable[[Column], Column]:
    """Fit both models and return the score of a text column, a probability from 0 to 1.

    ``labels`` has doc_id and toxic; documents labelled both ways count as toxic, null
    labels and ids are passed over.  About ``sample_rows`` documents of each class are
    used, chosen by a hash of their id: two thirds for the models, the rest for the
    curve.  The shared counts read all of ``docs``.  Without examples of both classes
    every score is 0.
    """
    truth = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    sizes = {row["toxic"]: row["count"] for row in truth.groupBy("toxic").count().collect()}
    chosen = [(F.col("toxic") == c) & (draw("doc_id") < sample_rows / sizes.get(c, 1)) for c in (_ORDINARY, _TOXIC)]
    sample = truth.filter(chosen[0] | chosen[1]).select(
        F.col("doc_id").alias("_id"), "toxic", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0).alias("held"))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"), "left")
    part = F.when(~F.col("held"), F.col("toxic")).otherwise(F.lit(_UNLABELLED))
    counts = (known.select("text", part.alias("part")).mapInArrow(_count_words, "part int, word string, n long")
              .groupBy("part", "word").agg(F.sum("n").alias("n")).checkpoint())
    if counts.filter(F.col("part") != _UNLABELLED).select("part").distinct().count() < 2:
        return lambda text: F.lit(0.0)
    # Only clear ratios matter, and words that are ordinary although their stem is not.
    ratios = log_ratios(counts).withColumn("ratio", F.when(F.col("ratio") > MARGIN, F.col("ratio")).otherwise(0.0))
    suspect = ratios.filter("word is null and ratio > 0").select("stem").withColumn("suspect", F.lit(True))
    kept = ratios.join(suspect, "stem", "left").filter("ratio > 0 or (suspect and word is not null)").toPandas()
    seen = kept["word"].notna()
    lexicon = spark.sparkContext.broadcast((dict(zip(kept["word"][seen], kept["ratio"][seen])),
                                            dict(zip(kept["stem"][~seen], kept["ratio"][~seen]))))
    held = known.filter("held").select("toxic", _rate(lexicon)(F.col("text")).alias("rate")).toPandas()
    slope, intercept = fit_curve(held["rate"].to_numpy(), held["toxic"].to_numpy(float))
    return lambda text: 1 / (1 + F.exp(-(_rate(lexicon)(text) * slope + intercept)))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity score stays below ``threshold``."""
    score = fit_scorer(spark, docs, labels)
    return docs.filter(score(F.col("text")) < threshold)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    score = fit_scorer(spark, docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
