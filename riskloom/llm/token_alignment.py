"""Which tokens of two tokenisers cover the same bytes.

Both tokenisers cut a text into tokens; wherever a token of each ends at the same byte, a group of
tokens closes and the two tokens are linked.  How often two ids are linked in all documents tells
which ids correspond.

Long texts are worked on in byte ranges, by any number of tasks.  A range knows the tokens that end
in it.  It yields a fragment: the tokens up to its first common end, whose group began in an earlier
range; the groups that close inside it; and the tokens after its last common end, whose group closes
later.  Fragments combine associatively, so a few rounds of grouping put any text together again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.common import read_table
from riskloom.llm.vocabularies import (
    WORD_START, WordMemory, bpe_tokenizer, encoded_words, lots, piece_tokenizer, read_vocabulary,
    vocabulary_path,
)
from riskloom.session import run_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
RANGE_CHARS = 1 << 16
FAN_IN, ROUNDS = 32, 3  # a string has less than 2**31 bytes, hence at most 32**3 ranges
COUNTED_LINKS = 2_000_000
TOGETHER = 200


class Fragment(NamedTuple):
    """The tokens that end in a byte range.

    Groups are written as ``a1,a2|b1;a3|b2``.  A link is one number, the a id above the b id's 32 bits.
    """

    n_a: int = 0
    n_b: int = 0
    links: bytes = b""
    head_a: str = ""
    head_b: str = ""
    closed: str | None = None  # None: no common end in this range, all tokens are in the head
    tail_a: str = ""
    tail_b: str = ""


FRAGMENT_SCHEMA = ("n_a long, n_b long, links binary, head_a string, head_b string, closed string, "
                   "tail_a string, tail_b string")


def _join(separator: str, *parts: str | None) -> str:
    return separator.join(filter(None, parts))


def combine(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, and ``Fragment()`` changes nothing."""
    if left.closed is None:
        groups = (_join(",", left.head_a, right.head_a), _join(",", left.head_b, right.head_b), *right[5:])
    else:
        between = _join(",", left.tail_a, right.head_a), _join(",", left.tail_b, right.head_b)
        if right.closed is None:
            groups = (*left[3:6], *between)
        else:
            groups = (*left[3:5], _join(";", left.closed, "|".join(between), right.closed), *right[6:])
    return Fragment(left.n_a + right.n_a, left.n_b + right.n_b, left.links + right.links, *groups)


def _of_words(words: Iterable[tuple[int, int, bytes, str]]) -> Fragment:
    """The fragment of neighbouring words, each with its number of tokens, links and groups."""
    columns = list(zip(*words))
    if not columns:
        return Fragment()
    n_a, n_b, links, groups = columns
    head, _, closed = ";".join(groups).partition(";")
    head_a, _, head_b = head.partition("|")
    return Fragment(sum(n_a), sum(n_b), b"".join(links), head_a, head_b, closed)


def _byte_level_sizes(vocabulary: dict[str, int]) -> np.ndarray:
    """Bytes of every id.  A byte-level vocabulary writes each byte as one character."""
    alphabet = set(ByteLevel.alphabet())
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token) if alphabet.issuperset(token) else len(token.encode())
    return sizes


class TokenPair:
    """A byte-level tokeniser (a) and a sentencepiece model with byte fallback (b)."""

    def __init__(self, a_vocabulary: bytes, b_vocabulary: bytes) -> None:
        self.a, self.b = bpe_tokenizer(a_vocabulary, special_as_text=True), piece_tokenizer(b_vocabulary)
        self.sizes_a = _byte_level_sizes(self.a.get_vocab())
        # U+2581 stands for a space, <0xHH> for a byte.
        self.sizes_b = np.array([1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace("▁", " ").encode())
                                 for i in range(len(self.b))])
        ids = range(max(len(self.sizes_a), len(self.sizes_b)))
        self.inside, self.closing = [f"{i}," for i in ids], [f"{i};" for i in ids]
        self.memory = WordMemory(self._whole_words)

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of words, each with a space before it; the model adds that by itself."""
        return list(encoded_words(self.a, [f" {word}" for word in words])), self.b.encode(words, num_threads=1)

    def _written(self, ids: np.ndarray, closes: np.ndarray) -> list[str]:
        """Comma-joined ids of each group, and at last of what follows the last group."""
        ends = (self.inside, self.closing)
        *groups, tail = "".join([ends[last][i] for i, last in zip(ids.tolist(), closes.tolist())]).split(";")
        return [*groups, tail.removesuffix(",")]

    def _align(self, ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray):
        """Common ends, the links there, the groups that they close, and the ids after the last."""
        closes_a, closes_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        *groups, tails = zip(self._written(ids_a, closes_a), self._written(ids_b, closes_b))
        links = ids_a[closes_a] << 32 | ids_b[closes_b]
        return ends_a[closes_a], links.tobytes(), list(map("|".join, groups)), tails

    def _whole_words(self, words: list[str]) -> Iterator[tuple[int, int, bytes, str]]:
        """Number of tokens, links and groups of each word.  Both tokenisers start anew with every word."""
        coded = self._encode(words)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in coded)
        common, links, groups, _ = self._align(ids_a, self.sizes_a[ids_a].cumsum(), ids_b, self.sizes_b[ids_b].cumsum())
        stops = np.cumsum([len(word.encode()) + 1 for word in words], dtype=np.int64)
        if not np.isin(stops, common).all():
            raise ValueError("a tokeniser changes texts; both must keep every byte")
        first = 0
        for of_a, of_b, last in zip(*coded, (np.searchsorted(common, stops) + 1).tolist()):
            yield len(of_a), len(of_b), links[8 * first:8 * last], ";".join(groups[first:last])
            first = last

    def _cut_word(self, word: str, start: int, stop: int) -> Fragment:
        """The tokens of a word that end after ``start`` up to ``stop`` bytes."""
        sides: list[np.ndarray] = []
        for (ids,), sizes in zip(self._encode([word]), (self.sizes_a, self.sizes_b)):
            ends = sizes[ids].cumsum()
            inside = (ends > start) & (ends <= stop)
            sides += np.array(ids)[inside], ends[inside]
        _, links, groups, tails = self._align(*sides)
        counts = len(sides[0]), len(sides[2])
        if not groups:
            return Fragment(*counts, links, *tails)
        return _of_words([(*counts, links, ";".join(groups))])._replace(tail_a=tails[0], tail_b=tails[1])

    def fragments(self, texts: Iterable[str | None], starts: Iterable[int],
                  stops: Iterable[int | None]) -> Iterator[Fragment]:
        """Fragments of whole texts (no stop), or of the bytes after ``start`` up to ``stop``."""
        ranges = iter(zip(starts, stops))
        for lot in lots(texts):
            split = [WORD_START.split(text) if text else [] for text in lot]
            known = self.memory.recall(split)
            for words, (start, stop) in zip(split, ranges):
                if stop is None:
                    yield _of_words([known[word] for word in words])
                    continue
                # A range may begin inside its first word and end inside its last.
                last = stop - sum(len(word.encode()) + 1 for word in words[:-1])
                if len(words) == 1:
                    yield self._cut_word(words[0], start, last)
                else:
                    yield combine_all([self._cut_word(words[0], start, stop),
                                       _of_words([known[word] for word in words[1:-1]]),
                                       self._cut_word(words[-1], 0, last)])


def combine_all(fragments: Iterable[Fragment]) -> Fragment:
    return reduce(combine, fragments, Fragment())


def cut_text(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of about ``size`` characters: whole words, and the bytes of them that count.

    The word at a cut goes to both sides, as only whole words can be tokenised; a word is never cut twice.
    Bytes include the space that every word has before it.
    """
    first = word = start = 0
    cut = size
    for space in chain(WORD_START.finditer(text), [None]):
        end = space.start() if space else len(text)
        if end > cut:
            cut = max(cut, word)
            yield text[first:end], start, len(text[first:cut].encode()) + 1
            first, start, cut = word, len(text[word:cut].encode()) + 1, end + size
        if space:
            word = space.end()
    yield text[first:], start, len(text[first:].encode()) + 1


def _combined(pieces: pd.Series) -> pd.DataFrame:
    """Fragments of neighbouring ranges, given in order, as one."""
    return pd.DataFrame([combine_all(Fragment(*(piece[name] for name in Fragment._fields)) for piece in of_row)
                         for of_row in pieces], columns=Fragment._fields)


def assemble(ranges: DataFrame) -> DataFrame:
    """Put the ranges of long texts together, ``FAN_IN`` neighbours at a time, until each text is one fragment."""
    combined = F.pandas_udf(_combined, FRAGMENT_SCHEMA)
    for _ in range(ROUNDS):
        ranges = (ranges.groupBy("row", (F.col("part") / FAN_IN).cast("long").alias("part"))
                  .agg(F.first("doc_id").alias("doc_id"),
                       F.array_sort(F.collect_list(F.struct("part", *Fragment._fields))).alias("pieces"))
                  .select("row", "doc_id", "part", combined("pieces").alias("all"))
                  .select("row", "doc_id", "part", "all.*"))
    return ranges


def tokenised(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, range_chars: int) -> DataFrame:
    """One fragment per document, with its doc_id.

    Rows are told apart by their place in ``docs``, which must not change when a task runs again:
    pass a stored table.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        (read_vocabulary(byte_vocabulary), read_vocabulary(piece_vocabulary)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(*vocabularies.value)
        types = [pa.int64(), pa.int64(), pa.binary(), *[pa.string()] * 5]
        # Ids take more room than text, so each result covers few documents.
        for batch in (some.slice(at, TOGETHER) for some in batches for at in range(0, some.num_rows, TOGETHER)):
            found = list(pair.fragments(*(batch[name].to_pylist() for name in ("text", "start", "stop"))))
            yield pa.record_batch([batch["row"], batch["doc_id"], batch["part"], *map(pa.array, zip(*found), types)],
                                  ["row", "doc_id", "part", *Fragment._fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
                for part, (piece, start, stop) in enumerate(cut_text(text, range_chars)):
                    yield pa.record_batch({
                        "row": pa.array([row], pa.int64()), "doc_id": pa.array([doc_id], pa.int64()),
                        "part": pa.array([part], pa.int64()), "text": pa.array([piece], pa.string()),
                        "start": pa.array([start], pa.int64()), "stop": pa.array([stop], pa.int64())})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.when(~F.contains("text", F.lit("▁")), F.col("text")).alias("text"))
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    whole = rows.filter(~is_long).select("row", "doc_id", F.lit(0).cast("long").alias("part"), "text",
                                         F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("stop"))
    ranges = rows.filter(is_long).mapInArrow(cut, whole.schema).repartition("row", "part")
    schema = f"row long, doc_id long, part long, {FRAGMENT_SCHEMA}"
    return (whole.mapInArrow(align, schema).union(assemble(ranges.mapInArrow(align, schema)))
            .select("doc_id", *Fragment._fields))


def link_counts(fragments: DataFrame) -> DataFrame:
    """How often ids are linked: link, n, and whether no link of its b id is commoner.

    Of two linked tokens, one ends with all bytes of the other.  The number of rows is therefore at
    most the number of bytes in both vocabularies, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for links in chain(batch["links"].to_pylist(), [None]):
                waiting.append(links or b"")
                size += len(waiting[-1])
                if links is None or size > 8 * COUNTED_LINKS:
                    counted = np.unique(np.frombuffer(b"".join(waiting), np.int64), return_counts=True)
                    yield pa.record_batch(list(counted), ["link", "n"])
                    waiting, size = [], 0

    of_b = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return (fragments.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
            .withColumn("best", F.col("n") == F.max("n").over(of_b)))


def align_tokens(docs: DataFrame, path: str, byte_vocabulary: str | None = None,
                 piece_vocabulary: str | None = None, range_chars: int = RANGE_CHARS) -> DataFrame:
    """Align the tokens of every document (doc_id, text): one row per input row.

    n_a and n_b count its tokens, n_groups the groups of tokens over the same bytes, n_links the
    linked tokens.  n_best counts the links that are the commonest of their b id in all documents
    (ties included), count_sum adds up how common they are.  groups_sha256 digests the groups as
    ``a1,a2|b1;a3|b2``.  Null and empty texts have no tokens (zeros and an empty digest), nor have
    texts with U+2581, which the piece vocabulary cannot tell from a space.  Missing and repeated
    ids are kept; other columns are left out.

    The links of all documents are stored in a new folder ``path`` in between.  Texts above
    ``range_chars`` characters are cut into ranges of that size.
    """
    spark = docs.sparkSession
    groups = F.concat_ws(";", F.concat("head_a", F.lit("|"), "head_b"), F.nullif("closed", F.lit("")))
    (tokenised(docs, vocabulary_path(BYTE_VOCABULARY, byte_vocabulary),
               vocabulary_path(PIECE_VOCABULARY, piece_vocabulary), range_chars)
     .select("doc_id", "n_a", "n_b", "links",
             F.when(F.col("n_a") > 0, F.sha2(groups, 256)).otherwise("").alias("groups_sha256"))
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    table = link_counts(stored).orderBy("link").toPandas()  # bounded by the vocabularies
    counts = spark.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("link", "n", "best")))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, n, best = counts.value
        for texts in batches:
            found = [np.searchsorted(known, np.frombuffer(links, np.int64)) for links in texts]
            yield pd.DataFrame({"n_links": list(map(len, found)), "n_best": [best[at].sum() for at in found],
                                "count_sum": [n[at].sum() for at in found]}, dtype="int64")

    return (stored.withColumn("rated", rate("links"))
            .select("doc_id", "n_a", "n_b", F.col("rated.n_links").alias("n_groups"), "rated.*", "groups_sha256"))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every landed document."""
    return align_tokens(read_table(spark, data_dir, "documents"), run_folder(spark, "token_links"))
