"""Quality rules for documents and, through them, for the hosts they come from.

Every document is measured and checked against a few rules.  A host's failure rate of each
rule is shrunk towards the rate of all hosts with an empirical beta prior, so small hosts are
not judged on a handful of documents; a host that most likely fails a rule is rejected with
all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.5
MAX_HOST_FAILURE = 0.5
MOST_PRIOR_DOCS = 1e6  # weight of the prior where hosts do not differ beyond chance
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    windows, kinds = ids, len(numbers)
    for shift in range(1, WINDOW_WORDS):
        if kinds * len(numbers) >= 1 << 63:  # number the windows anew before the codes overflow
            kept, windows = np.unique(windows, return_inverse=True)
            kinds = len(kept)
        windows, kinds = windows[:-1] * len(numbers) + ids[shift:], kinds * len(numbers)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    marked = np.zeros(len(words), bool)
    for start in (order[1:][same], order[:-1][same]):
        for shift in range(WINDOW_WORDS):
            marked[start + shift] = True
    return int(marked.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def measures(text: Column) -> Column:
    """The ``MEASURES`` of a text column, as a struct."""
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text) for text in texts], columns=MEASURES, dtype="int64")

    return of_texts(text)


def rules() -> dict[str, Column]:
    """Rules by name; true means that a document fails."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT,
        "symbols": F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD,
        "duplicate_lines": F.col("n_dup_lines") > F.col("n_lines") * MAX_DUPLICATE_LINES,
    }


def host_verdicts(checked: DataFrame) -> DataFrame:
    """Shrunken failure rate of each rule per host, and whether the host is rejected.

    The beta prior of a rule has the mean of all documents; its weight, in documents, follows
    from how much the hosts' rates differ beyond chance (method of moments): the squared
    deviations, weighted by documents, less what equal hosts would show.  Where nothing is left,
    as with hosts of one document each, every host gets about the mean.
    """
    names = list(rules())
    hosts = checked.groupBy("host").agg(F.count("*").alias("docs"), *(F.count_if(name).alias(name) for name in names))
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("docs").alias("docs"),
                     F.sum(F.col("docs").cast("double") ** 2).alias("squares"),
                     *(F.sum(name).alias(name) for name in names),
                     *(F.sum(F.col(name).cast("double") ** 2 / F.col("docs")).alias(f"{name}_squares") for name in names)).first()
    rates = {}
    for name in names:
        mean = sums[name] / sums["docs"] if sums["docs"] else 0.0
        weight = MOST_PRIOR_DOCS
        if 0 < mean < 1:
            by_chance = sums["hosts"] - 1
            beyond = (sums[f"{name}_squares"] - sums[name] * mean) / (mean * (1 - mean)) - by_chance
            possible = sums["docs"] - sums["squares"] / sums["docs"] - by_chance
            if beyond > 0 and possible > 0:
                weight = min(max(possible / beyond - 1, 1.0), MOST_PRIOR_DOCS)
        rates[name] = (F.col(name) + mean * weight) / (F.col("docs") + weight)
    return hosts.select("host", "docs", *(rate.alias(f"{name}_rate") for name, rate in rates.items()),
                        (F.greatest(*rates.values()) > MAX_HOST_FAILURE).alias("host_rejected"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure all documents and decide which to keep.

    Returns doc_id, the ``MEASURES``, base_failed (too short or too repetitive),
    host_rejected and kept.  Documents without a host form one host of their own.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), measures(F.col("text")).alias("m"))
    checked = measured.select("doc_id", "host", "m.*").withColumns(rules()).checkpoint()
    verdicts = host_verdicts(checked).select(F.col("host").alias("_host"), "host_rejected")
    return (checked.join(verdicts, F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("base_failed", F.col("short") | F.col("repetitive"))
            .select("doc_id", *MEASURES, "base_failed", "host_rejected",
                    (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for the host."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rejected")
