"""Spelling variants: rare words that differ by one edit from a much commoner one.

Words differ by a single edit exactly if the letters they share at the front and at the back add up
to the length of the longer one minus one.  Such words share half of the longer one at the front or
at the back, so words are grouped by halves.  The words of a group are cut into tiles, and every two
tiles are compared in one go, as matrices of code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 5, 3, 2
TILE_WORDS = 512
TILE_CHARS = 1 << 20  # tiles of very long words hold fewer
HALF = ["longest", "front", "half"]


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word (a run of Latin letters, A to Z as small letters) in all texts: word, n."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return (docs.select(runs.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n")))


def _code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, once padded at the back and once at the front."""
    front, back = np.zeros((2, len(words), width), np.uint32)
    for row, word in enumerate(words):
        points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        front[row, :len(points)] = points
        back[row, width - len(points):] = points
    return front, back


def _shared(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Number of equal leading columns for every pair of rows."""
    same = np.ones((len(ours), len(theirs)), bool)
    length = np.zeros(same.shape, np.int32)
    for one, other in zip(ours.T, theirs.T):
        same &= one[:, None] == other
        if not same.any():
            break
        length += same
    return length


def single_edits(ours: list[str], theirs: list[str], longest: int, front: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs one edit apart whose longer word has ``longest`` letters.

    All words have that length or one less.  Groups by back halves leave out pairs that also share
    the front half, so that each pair is found once.
    """
    (front_a, back_a), (front_b, back_b) = _code_points(ours, longest), _code_points(theirs, longest)
    lead = _shared(front_a, front_b)
    near = lead + _shared(back_a[:, ::-1], back_b[:, ::-1]) >= longest - 1
    near &= (front_a[:, -1:] > 0) | (front_b[:, -1] > 0)  # one of the two has the full length
    near &= lead < longest  # else they are equal
    if not front:
        near &= lead < longest // 2
    return np.nonzero(near)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words one inserted, deleted or replaced code point apart.

    ``words`` has one row per word (word, n).  Each pair comes in both directions: word, near, near_n.
    """
    length = F.length("word")
    halves = F.array(*(
        F.struct((length + more).alias("longest"), F.lit(front).alias("front"),
                 (F.left if front else F.right)(F.col("word"), F.floor((length + more) / 2).cast("int")).alias("half"))
        for more in (0, 1) for front in (True, False)))
    keyed = words.select("word", "n", F.explode(halves).alias("of")).select("word", "n", "of.*")
    tile_size = F.greatest(F.lit(1), F.least(F.lit(TILE_WORDS), F.floor(TILE_CHARS / F.col("longest"))))
    groups = (keyed.groupBy(*HALF).agg(F.count("*").alias("words")).filter("words > 1")
              .select(*HALF, F.ceil(F.col("words") / tile_size).alias("tiles")))
    # Dealing by tile, not by group, spreads a large group.
    tiles = (keyed.join(groups, HALF).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
             .repartition(*HALF, "tile").groupBy(*HALF, "tile")
             .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")).checkpoint())
    other = tiles.select(*HALF, *(F.col(name).alias(f"other_{name}") for name in ("tile", "words", "counts")))
    pairs = tiles.join(other, HALF).filter("tile <= other_tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                ours, theirs = single_edits(one["words"], one["other_words"], one["longest"], one["front"])
                sides = [(ours, theirs, "", "other_")]
                if one["tile"] != one["other_tile"]:  # a tile that meets itself gives both directions
                    sides.append((theirs, ours, "other_", ""))
                for here, there, mine, its in sides if len(ours) else []:
                    yield pa.record_batch({
                        "word": pa.array([one[f"{mine}words"][i] for i in here], pa.string()),
                        "near": pa.array([one[f"{its}words"][i] for i in there], pa.string()),
                        "near_n": pa.array([one[f"{its}counts"][i] for i in there], pa.int64())})

    return pairs.repartition(*HALF, "tile", "other_tile").mapInArrow(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one: word, root.  ``forms`` (word, form) has no cycles.

    Every round doubles the steps taken.
    """
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = (steps.join(onward, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
                 .checkpoint())
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all texts by spelling: word, form, root, n, n_near, form_n.

    Takes words of at least five letters that occur three times or more.  A word's form is the
    commonest word one edit away (of equally common ones, the first in code-point order), if that is
    at least twice as common; root is the end of the chain of forms, or the word itself.  n and form_n
    are occurrences, n_near the number of words one edit away.  Null and empty texts have no words;
    ids and other columns are not used.
    """
    words = (word_counts(docs).filter((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)).checkpoint())
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = (words.join(best, "word", "left")
             .withColumn("is_form", -F.col("best.less") >= MIN_RATIO * F.col("n"))
             .select("word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(F.col("is_form"), -F.col("best.less")).alias("form_n"))
             .checkpoint())
    roots = last_forms(found.filter("form IS NOT NULL"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
