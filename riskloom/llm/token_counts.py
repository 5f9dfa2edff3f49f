"""Token counts of documents without tokenising all of their words.

Many words are a single entry of the vocabulary.  Which of them really come out as one token is
proven once, by encoding every entry alone.  A text is then cut into words; proven words count
one each, and only the others go through the tokeniser's merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.common import read_table
from riskloom.llm.vocabularies import (
    WORD_START, WordMemory, lots, piece_tokenizer, read_vocabulary, vocabulary_path,
)

VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def whole_tokens(model: SentencePieceProcessor) -> list[str]:
    """Words that the model encodes as one token when they stand alone.

    Fails if an entry of the vocabulary goes on into a next word: texts could not be cut into words then.
    """
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(len(model)) if not model.is_control(i)]
    if joined := [piece for piece in pieces if WORD_START.search(piece)]:
        raise ValueError(f"the vocabulary joins words: {joined[:3]}")
    # The model puts a space before a text, so an entry that starts with one stands for the rest.
    words = [piece[1:] for piece in pieces if piece[0] == " " and len(piece) > 1]
    return [word for word, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1]


def text_tokens(model: SentencePieceProcessor, whole: list[str], batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Number of tokens of every text in ``batches``, given the words proven to be one token."""
    # An empty text is one empty word.
    memory = WordMemory(lambda words: map(len, model.encode(words, num_threads=1)), dict.fromkeys(whole, 1))
    for texts in batches:
        counts: list[int] = []
        for lot in lots(texts):
            words = [WORD_START.split(text) for text in lot]
            tokens = memory.recall(words)
            counts += [sum(map(tokens.__getitem__, of_text)) for of_text in words]
        yield pd.Series(counts, dtype="int64")


def token_count(spark: SparkSession, text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of a text column under a sentencepiece model, without begin and end marks.

    Null and empty texts have none.  Workers get the model and its proven words, which together
    are about as large as the vocabulary file.
    """
    vocabulary = read_vocabulary(vocabulary_file)
    shared = spark.sparkContext.broadcast((vocabulary, whole_tokens(piece_tokenizer(vocabulary))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, whole = shared.value
        return text_tokens(piece_tokenizer(model), whole, batches)

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    One row per input row, also for missing or repeated ids; other columns are left out.  Null
    texts count as empty.
    """
    path = vocabulary_path(VOCABULARY, vocabulary_file)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(docs.sparkSession, F.col("text"), path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every landed document."""
    return count_tokens(read_table(spark, data_dir, "documents"))
