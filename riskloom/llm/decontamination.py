"""Find benchmark passages inside documents, also when slightly edited.

By the q-gram lemma a passage of m letters that occurs with at most k edits shares at least
m - q + 1 - k*q of its q-grams with the text, and all of them lie on neighbouring diagonals
(position in the text minus position in the passage).  Shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are verified by banded alignment.
Only letters and digits are compared, in lower case.  Long items are searched as a whole and
as overlapping passages, each with edits of its own, so that a copied part is found too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import read_table

Q = 8
MAX_EDIT_RATIO = 0.1
PART_WORDS = 30  # longer items are also searched in parts; the next begins half as far on, so 45 copied words hold one
WORD = r"\S{1,16}"  # longer words count as several, also in scripts without spaces
BLOCK_CHARS = 4_000_000  # benchmark text that one index holds; more text means more indexes
PIECE = 1 << 20  # letters of a document looked at together
MATCHES = 1 << 20  # shared q-grams counted together
_BASE = 0x9E3779B97F4A7C15 | 1


def _folding() -> np.ndarray:
    """Lower-case code point of each letter or digit of the basic plane, 0 for all else."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalnum() else 0 for c in range(1 << 16)], np.uint32)


def _grams(letters: np.ndarray) -> np.ndarray:
    """Rolling hashes of all windows of Q letters (a power of two)."""
    hashes, width = letters.astype(np.uint64), 1
    while width < Q:
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    return hashes


def item_parts(text: str) -> list[str]:
    """Overlapping passages of ``PART_WORDS`` words that cover a long text; none for others."""
    words = [m.span() for m in re.finditer(WORD, text)]
    last = len(words) - PART_WORDS
    starts = [*range(0, last, PART_WORDS // 2), last] if last > 0 else []
    return [text[words[at][0]:words[at + PART_WORDS - 1][1]] for at in starts]


class PassageIndex:
    """Q-gram index over a bounded block of benchmark passages."""

    def __init__(self, passages: list[tuple], max_edit_ratio: float = MAX_EDIT_RATIO) -> None:
        self.fold = _folding()
        pieces = [(key, owner, part, piece) for owner, (key, text) in enumerate(passages)
                  for part, piece in enumerate([text or "", *item_parts(text or "")])]
        pieces = [(key, owner, part > 0, letters) for key, owner, part, piece in pieces
                  if len(letters := self._letters(piece)[0]) >= Q]
        self.items = [(key, letters) for key, _, _, letters in pieces]
        self.owner = [owner for _, owner, _, _ in pieces]
        self.is_part = [is_part for _, _, is_part, _ in pieces]
        self.lengths = lengths = np.array([len(letters) for _, letters in self.items], np.int64)
        # The bound must stay positive: short passages get a smaller edit budget.
        self.edits = np.minimum((lengths * max_edit_ratio).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - self.edits * Q
        grams = [_grams(letters) for _, letters in self.items] or [np.zeros(0, np.uint64)]
        order = np.argsort(np.concatenate(grams), kind="stable")
        self.hashes, self.first, self.count = np.unique(
            np.concatenate(grams)[order], return_index=True, return_counts=True)
        sizes = [len(g) for g in grams]
        self.item = np.repeat(np.arange(len(grams)), sizes)[order]
        self.position = np.concatenate([np.arange(n) for n in sizes])[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)

    def _letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Folded letters, and for all characters whether they are letters."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        folded = self.fold[np.minimum(points, 0xFFFF)]
        if len(points) and points.max() > 0xFFFF:
            folded = np.where(points > 0xFFFF, points, folded)
        kept = folded != 0
        return folded[kept], kept

    def find(self, text: str | None) -> list[tuple]:
        """All passages in a text as (item, start, end, edits), in characters of the text.

        Where a whole item is found, its parts are not listed again.
        """
        if not text or not self.items:
            return []
        letters, kept = self._letters(text)
        overlap = 2 * max(len(p) for _, p in self.items)
        found = {hit for at in range(0, max(1, len(letters)), PIECE)
                 for hit in self._matches(letters, at, min(len(letters), at + PIECE + overlap))}
        if not found:
            return []
        places, out = np.flatnonzero(kept), []
        taken: dict[int, list[tuple[int, int]]] = {}  # disjoint spans of each passage, in order
        for edits, item, start, end in sorted(found, key=lambda hit: (self.is_part[hit[1]], hit)):
            spans = taken.setdefault(self.owner[item], [])
            at = bisect_left(spans, (start, end))
            if (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or spans[at][0] >= end):
                spans.insert(at, (start, end))
                out.append((edits, item, start, end))
        return [(self.items[item][0], int(places[start]), int(places[end - 1]) + 1, edits)
                for edits, item, start, end in sorted(out, key=lambda hit: hit[2:])]

    def _matches(self, letters: np.ndarray, start: int, end: int) -> Iterator[tuple]:
        if end - start < Q:
            return
        hashes = _grams(letters[start:end])
        at = np.flatnonzero(self.known[self._slot(hashes)])
        rank = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        shared = self.hashes[rank] == hashes[at]
        at, rank = at[shared], rank[shared]
        for key in self._full_bands(at, rank):
            item, width = key >> 40, int(self.edits[key >> 40]) + 1
            low = start + ((key & (1 << 40) - 1) - (1 << 32)) * width - width
            yield from self._aligned(letters, item, low, 4 * width)

    def _full_bands(self, at: np.ndarray, rank: np.ndarray) -> Iterator[int]:
        """Bands (item and number in one key) with enough shared q-grams.

        A repetitive text shares each q-gram with many places of a repetitive passage.  They are
        counted in lots, in text order; a band is settled once the text has moved past it.
        """
        times = self.count[rank]
        lots = np.flatnonzero(np.diff((np.cumsum(times) - 1) // MATCHES, prepend=-1)).tolist()
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for first, last in zip(lots, [*lots[1:], len(at)]):
            n = times[first:last]
            entry = np.repeat(self.first[rank[first:last]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            item = self.item[entry]
            band = (np.repeat(at[first:last], n) - self.position[entry]) // (self.edits[item] + 1) + (1 << 32)
            new, times_new = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times_new])).astype(np.int64)
            item = keys >> 40
            past = ((keys & (1 << 40) - 1) - (1 << 32) + 2) * (self.edits[item] + 1) + self.lengths[item]
            settled = past <= at[last] if last < len(at) else np.ones(len(keys), bool)
            yield from keys[settled & (counts >= self.least[item])].tolist()
            keys, counts = keys[~settled], counts[~settled]

    def _aligned(self, letters: np.ndarray, item: int, low: int, width: int) -> Iterator[tuple]:
        """Best alignment of a passage that starts within ``width`` letters from ``low``."""
        passage, most = self.items[item][1], int(self.edits[item])
        low, high = max(0, low), low + width + len(passage)
        region = letters[low:high]
        exact = region.tobytes().find(passage.tobytes())
        if exact >= 0 and exact % 4 == 0:
            yield 0, item, low + exact // 4, low + exact // 4 + len(passage)
            return
        edits, end = banded_alignment(passage, region, width)
        if edits <= most and end:
            _, size = banded_alignment(passage[::-1], region[:end][::-1], most + 1)
            yield edits, item, low + end - size, low + end


def banded_alignment(passage: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``region`` starting in its first ``width`` letters.

    Returns the edits and the end of that part.  Only diagonals up to ``width`` either way are
    computed; one row of the table is one vector step.
    """
    spread = np.arange(-width, width + 1)
    padded = np.concatenate([np.zeros(width, np.uint32), region, np.zeros(len(passage) + 2 * width, np.uint32)])
    far = len(passage) + len(region) + 1
    costs = np.where(spread >= 0, 0, far)
    for row, letter in enumerate(passage):
        place = row + spread  # of the region's letter that a diagonal pairs with this one
        inside = (place >= 0) & (place < len(region))
        paired = np.where(inside, costs + (padded[row:row + len(spread)] != letter), far)
        costs = np.minimum(paired, np.append(costs[1:], far) + 1)
        costs = np.minimum.accumulate(costs - spread) + spread  # letters of the region left over
    ends = len(passage) + spread
    costs = np.where((ends >= 0) & (ends <= len(region)), costs, far)
    best = int(costs.argmin())
    return int(costs[best]), int(ends[best])


def _search(passages: Broadcast, max_edit_ratio: float, schema: str) -> Callable[[Column], Column]:
    @F.pandas_udf(schema)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(passages.value, max_edit_ratio)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), hit)) for hit in index.find(text)]
                             for text in texts], dtype=object)

    return search


def leaked_passages(spark: SparkSession, benchmark: DataFrame, text: Column,
                    max_edit_ratio: float = MAX_EDIT_RATIO) -> Column:
    """Array of (item_id, start, end, edits) for the benchmark passages in each text.

    The benchmark is indexed in blocks of about ``BLOCK_CHARS`` characters, so no broadcast
    grows with it.  Null texts and passages give no match, nor do passages under eight
    letters, which name nothing.
    """
    # Parts overlap by half: with the whole, a long item is indexed three times.
    times = F.when(F.regexp_count("text", F.lit(WORD)) > PART_WORDS, 3).otherwise(1)
    chars = benchmark.agg(F.sum(F.length("text") * times)).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"array<struct<item_id:{kind},start:int,end:int,edits:int>>"
    found = []
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = [tuple(row) for row in rows.select("item_id", "text").distinct().collect()]
        found.append(_search(spark.sparkContext.broadcast(passages), max_edit_ratio, schema)(text))
    return found[0] if blocks == 1 else F.concat(*found)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item, or part of a long one, in a document: doc_id, item_id, start, end, edits."""
    leaks = leaked_passages(spark, benchmark, F.col("text"))
    return (docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.explode("leaks").alias("leak"))
            .select("doc_id", "leak.*"))


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage."""
    return docs.filter(F.size(leaked_passages(spark, benchmark, F.col("text"))) == 0)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages found in documents."""
    return find_leaks(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
