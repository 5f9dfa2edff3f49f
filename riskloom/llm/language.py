"""Language of a text by sparse logistic regression on TF-IDF character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets.  The multinomial
model is fitted with follow-the-regularised-leader: per-bucket learning rates and elastic-net
penalties that leave most weights at exactly zero.  A temperature fitted on documents kept
apart turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import draw, fold, read_table

BUCKETS = 1 << 17
SAMPLE_ROWS = 4_000  # expected number of documents that the model is fitted on, spread evenly over languages
EPOCHS = 3
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 1e-3, 1e-4
SCALE = 30.0  # brings relative frequencies near one, where the penalties are meant to act
PIECE = 1 << 20  # characters hashed at once
UNKNOWN = "und"


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of one, two and three characters of a text, in pieces."""
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        one = np.frombuffer(text[at:at + PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
        fresh = min(PIECE, len(text) - at)  # runs that start here, not in the next piece
        for order, runs in enumerate((one, two, three)):
            yield ((runs[:fresh] + np.uint32(order)) * np.uint32(0xC2B2AE3D) >> np.uint32(15)).astype(np.int32)


def _frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their relative frequencies."""
    counts = sum(np.bincount(runs, minlength=BUCKETS) for runs in ngram_buckets(text))
    used = np.flatnonzero(counts)
    return used, counts[used] / counts.sum()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs."""
    total, seen = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool)
    for batch in batches:
        for text in batch["text"].to_pylist():
            for runs in ngram_buckets(text):
                seen[runs] = True
            total += seen
            seen[:] = False
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "docs": pa.array(total[used], pa.int64())})


def _features(text: Column) -> Column:
    @F.pandas_udf("buckets array<int>, weights array<float>")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_frequencies(text) for text in texts], columns=["buckets", "weights"])

    return of_texts(text)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(-1, keepdims=True))
    return shifted / shifted.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, classes: int) -> np.ndarray:
    """Weights (bucket x class) of a multinomial model after a few passes over the rows."""
    lead, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        z = lead[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(squares[at])) / RATE + L2), 0.0)

    shuffle = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in shuffle.permutation(len(rows)):
            used, values = rows[i]
            now = weights(used)
            error = softmax(values @ now)
            error[targets[i]] -= 1
            slope = values[:, None] * error
            before = squares[used]
            squares[used] += slope**2
            lead[used] += slope - (np.sqrt(squares[used]) - np.sqrt(before)) / RATE * now
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Divisor of the logits under which the held-back targets are likeliest."""
    if not len(targets):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    return float(min(options, key=lambda t: -np.log(softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean()))


def fit_language_model(spark: SparkSession, labelled: DataFrame,
                       sample_rows: int = SAMPLE_ROWS) -> Callable[[Column], Column]:
    """Fit on the rows (doc_id, text, lang) and return a function from a text column to (lang, score).

    Document frequencies come from all rows; the model is fitted on a sample of about
    ``sample_rows``, chosen by a hash of the id, with equal shares for all languages.  Rows
    without text or language are passed over.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text when there was nothing to learn from.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    langs = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = sorted(langs)
    counted = (labelled.select("text").mapInArrow(_document_counts, "bucket int, docs long")
               .groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas())
    idf = np.full(BUCKETS, np.log(1.0 + sum(langs.values())))
    idf[counted["bucket"]] = np.log((1.0 + sum(langs.values())) / (1.0 + counted["docs"]))
    idf = (idf + 1) * SCALE
    if names:
        share = F.create_map(*(F.lit(v) for lang in names for v in (lang, min(1.0, sample_rows / len(names) / langs[lang]))))
        sample = (labelled.filter(draw("doc_id", "text") < F.element_at(share, F.col("lang")))
                  .select("lang", _features(F.col("text")).alias("f"), (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held"))
                  .select("lang", "held", "f.*").toPandas())
        rows = [(used, weights * idf[used]) for used, weights in zip(sample["buckets"], sample["weights"])]
        targets, held = sample["lang"].map(names.index).to_numpy(int), sample["held"].to_numpy(bool)
        weights = fit_ftrl([row for row, h in zip(rows, held) if not h], targets[~held], len(names))
        logits = np.array([values @ weights[used] for (used, values), h in zip(rows, held) if h]).reshape(-1, len(names))
        table = (weights * idf[:, None] / fit_temperature(logits, targets[held])).astype(np.float32)
    else:
        table = np.zeros((BUCKETS, 0), np.float32)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = shared.value

        def of_text(text: str | None) -> tuple[str, float]:
            if not names or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            # The model is linear: adding up weights gives the same as counting n-grams first.
            logits, runs = np.zeros(len(names)), 0
            for buckets in ngram_buckets(text):
                logits += weights.take(buckets, 0).sum(0, dtype=np.float64)
                runs += len(buckets)
            chances = softmax(logits / runs)
            return names[chances.argmax()], float(chances.max())

        for texts in batches:
            yield pd.DataFrame([of_text(text) for text in texts], columns=["lang", "score"])

    return predict


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    predict = fit_language_model(spark, docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
