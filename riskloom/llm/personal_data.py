"""Personal data in texts: fixed patterns, and a tagger that finds what resembles them.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers.  A
linear-chain conditional random field over word shapes learns from a small table of tagged
words how such data look and what stands around them, and adds spans that the patterns miss,
such as phone numbers without a country code.  Only surroundings of digits and @ signs are
tagged: no kind of data here does without them.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import draw, read_table

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
# A match can only begin where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SAMPLE_ROWS = 20_000  # documents that examples are taken from
EXAMPLE_ROWS = 3_000  # tagged word sequences that the model is fitted on
NEAR = 60  # characters around a digit or @ that are tagged, up to the ends of their words
SEQUENCE_WORDS = 32  # decoded together; longer runs are decoded in overlapping sequences
FEATURES = 1 << 14
STEPS, RATE, PENALTY = 120, 0.2, 1e-4
TRIGGER = re.compile(r"[0-9@]+")
SPACE = re.compile(r"\s")
WORD = re.compile(r"\S+")
NOT_DIGIT = re.compile(r"[^0-9]")
LEAST_DIGITS = 6  # of a number in one word with another; fewer are the other's port or extension
EDGES = " \t\r\n.,;:!?*#$%&\"'<>|"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _in_range(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.split("."))


def checked_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """All that is formed like personal data, as (start, kind number, end, valid).

    Invalid are addresses with a part above 255 and card numbers with a wrong check digit.
    """
    found = [(start, 0, end, True) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end(), _in_range(m[0])) for m in IP.finditer(text)]
    for kind, pattern, least, most, valid in ((2, CARD, 12, 19, luhn), (3, PHONE, 9, 15, bool)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most:
                found.append((m.start(), kind, m.end(), valid(digits)))
    return sorted(found)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Valid personal data as (start, kind number, end)."""
    return [span[:3] for span in checked_spans(text) if span[3]]


class _Shapes(dict):
    """Translation of characters to A, a, 9 or themselves."""

    def __missing__(self, point: int) -> str:
        c = chr(point)
        self[point] = shape = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        return shape


def word_features(words: list[str], shapes: _Shapes) -> np.ndarray:
    """Hashed features of each word of a sequence: its shape, and its neighbours' outlines."""
    full = [re.sub(r"a+", "a", re.sub(r"A+", "A", word.translate(shapes)))[:24] for word in words]
    outline = ["", *(re.sub(r"9+", "9", shape) for shape in full), ""]
    rows = [(f"0{shape}", f"1{own}", f"2{left}", f"3{right}", f"4{left} {shape}", f"5{shape} {right}")
            for shape, left, own, right in zip(full, outline, outline[1:], outline[2:])]
    return np.array([[zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in row] for row in rows])


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of the words around digits and @ signs, one list for each stretch of the text."""
    areas: list[list[int]] = []
    for m in TRIGGER.finditer(text):
        reached = areas[-1][1] if areas else 0
        if areas and m.end() + NEAR <= reached:
            continue
        start = max(reached, m.start() - NEAR)
        while start > reached and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, m.end() + NEAR)
        end = space.start() if space else len(text)
        if areas and start <= reached + 1:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    for start, end in areas:
        yield [m.span() for m in WORD.finditer(text, start, end)]


def overlapping(count: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a run of words into sequences (start, stop, first, last).

    Sequences overlap by half; the tags of each count from ``first`` to ``last`` only, so every
    word is tagged once and with words around it.
    """
    half = SEQUENCE_WORDS // 2
    starts = range(0, max(1, count - half), half)
    for start in starts:
        yield (start, min(count, start + SEQUENCE_WORDS), start and start + half // 2,
               count if start == starts[-1] else start + half + half // 2)


def _tagged_words(text: str | None) -> list[dict]:
    out, spans = [], pattern_spans(text) if text else []
    for words in (run[at:at + SEQUENCE_WORDS] for run in word_runs(text or "") for at in range(0, len(run), SEQUENCE_WORDS)):
        tags = [next((kind + 1 for s, kind, e in spans if s < end and e > start), 0) for start, end in words]
        out.append({"words": [text[start:end] for start, end in words], "tags": tags})
    return out


def tagged_words(text: Column) -> Column:
    """Word sequences with the tags that the patterns give them: 0, or 1 and the kind's number."""
    @F.pandas_udf("array<struct<words:array<string>,tags:array<int>>>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([_tagged_words(text) for text in texts], dtype=object)

    return of_texts(text)


def _batch(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all sequences in one (sequence, word, feature) array, and the lengths."""
    lengths = np.array([len(s) for s in sequences])
    features = np.zeros((len(sequences), lengths.max(), 6), np.int64)
    for row, sequence in zip(features, sequences):
        row[:len(sequence)] = sequence
    return features, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(examples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of tags by feature, and of tags by the tag before.

    ``examples`` has columns words and tags.  Gradients come from the forward-backward
    recursion over all sequences at once; steps are scaled per weight.
    """
    tags_used = len(KINDS) + 1
    emit, move = np.zeros((FEATURES, tags_used)), np.zeros((tags_used, tags_used))
    examples = examples[examples["words"].map(len) > 0]
    if examples.empty:
        emit[:, 0] = 1.0
        return emit, move
    shapes = _Shapes()
    features, lengths = _batch([word_features(list(words), shapes) for words in examples["words"]])
    count, longest, _ = features.shape
    real = np.arange(longest) < lengths[:, None]
    truth = np.zeros((count, longest), int)
    truth[real] = np.concatenate([list(tags) for tags in examples["tags"]])
    wanted = np.eye(tags_used)[truth] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", wanted[:, :-1], wanted[:, 1:])
    squares = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    for _ in range(STEPS):
        score = emit[features].sum(2) * real[..., None]
        ahead, back = [score[:, 0]], [np.zeros((count, tags_used))]
        for t in range(1, longest):
            step = _log_sum(ahead[-1][:, :, None] + move, 1) + score[:, t]
            ahead.append(np.where(real[:, t, None], step, ahead[-1]))
            s = longest - t
            step = _log_sum(move + (score[:, s] + back[-1])[:, None, :], 2)
            back.append(np.where(real[:, s, None], step, back[-1]))
        ahead, back = np.stack(ahead, 1), np.stack(back[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + back - total) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + move + (score + back)[:, 1:, None, :] - total[..., None]) * real[:, 1:, None, None]
        error = (chance - wanted).reshape(-1, tags_used)
        slope = np.stack([np.bincount(features.ravel(), np.repeat(error[:, k], 6), FEATURES) for k in range(tags_used)], 1)
        for weights, gradient, seen in ((emit, slope, squares[0]), (move, both.sum((0, 1)) - pairs, squares[1])):
            gradient = gradient / count + PENALTY * weights
            seen += gradient**2
            weights -= RATE * gradient / np.sqrt(seen)
    return emit, move


def viterbi(emit: np.ndarray, move: np.ndarray, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """Likeliest tags of many feature sequences, decoded together."""
    if not sequences:
        return []
    features, lengths = _batch(sequences)
    score, real = emit[features].sum(2), np.arange(features.shape[1]) < lengths[:, None]
    best, came = score[:, 0], []
    for t in range(1, features.shape[1]):
        options = best[:, :, None] + move
        came.append(np.where(real[:, t, None], options.argmax(1), np.arange(len(move))))
        best = np.where(real[:, t, None], options.max(1) + score[:, t], best)
    path = [best.argmax(1)]
    for step in reversed(came):
        path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
    return [tags[:n] for tags, n in zip(np.stack(path[::-1], 1), lengths)]


def _added(text: str, words: list[tuple[int, int]], tags: np.ndarray, known: list[tuple]) -> Iterator[tuple]:
    """Spans of neighbouring words with one tag, stripped of marks, without what is found already.

    What failed the check of its kind is not added as that kind, but may be another: a phone
    number can have as many digits as a card.
    """
    cuts = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
    for first, last in zip(cuts, cuts[1:]):
        if tags[first]:
            kind, at, stop = int(tags[first]) - 1, words[first][0], words[last - 1][1]
            taken = [(s, e) for s, k, e, valid in known if (valid or k == kind) and s < stop and e > at]
            for s, e in [*taken, (stop, stop)]:
                start, end = at, max(at, s)
                whole = not taken or any(start <= a and b <= end and TRIGGER.search(text, a, b) for a, b in words[first:last])
                start += len(text[start:end]) - len(text[start:end].lstrip(EDGES))
                end -= len(text[start:end]) - len(text[start:end].rstrip(EDGES))
                if start < end and (whole or "@" in text[start:end] or len(NOT_DIGIT.sub("", text[start:end])) >= LEAST_DIGITS):
                    yield start, kind, end
                at = max(at, e)


def personal_data(spark: SparkSession, examples: DataFrame) -> Callable[[Column], Column]:
    """Fit the tagger on a small table (words, tags) and return a function that finds spans.

    A text column becomes an array of (kind, start, end, learned), sorted by start and kind;
    ends are exclusive and learned tells spans that the tagger added.  Null is an empty text.
    """
    model = spark.sparkContext.broadcast(fit_tagger(examples.toPandas()))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,learned:boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = _Shapes()
        for texts in batches:
            texts = [text or "" for text in texts]
            formed = [checked_spans(text) for text in texts]
            spans = [[(*span[:3], False) for span in known if span[3]] for known in formed]
            runs = [(i, run) for i, text in enumerate(texts) for run in word_runs(text)]
            tags = [np.zeros(len(run), np.int8) for _, run in runs]
            places = [(r, *part) for r, (_, run) in enumerate(runs) for part in overlapping(len(run))]
            for at in range(0, len(places), 2_000):
                part = places[at:at + 2_000]
                found = viterbi(*model.value, [word_features([texts[runs[r][0]][s:e] for s, e in runs[r][1][start:stop]], shapes)
                                               for r, start, stop, _, _ in part])
                for (r, start, _, first, last), decoded in zip(part, found):
                    tags[r][first:last] = decoded[first - start:last - start]
            for (i, run), tagged in zip(runs, tags):
                if tagged.any():
                    spans[i] += [(*span, True) for span in _added(texts[i], run, tagged, formed[i])]
            yield pd.Series([[{"kind": KINDS[kind], "start": start, "end": end, "learned": learned}
                              for start, kind, end, learned in sorted(found)] for found in spans], dtype=object)

    return find


def example_sequences(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, rows: int = EXAMPLE_ROWS) -> DataFrame:
    """A small tagged table from documents: words and the tags that the patterns give them.

    Takes at most ``rows`` word sequences from about ``sample_rows`` documents, both chosen by hash.
    """
    share = sample_rows / max(1, docs.count())
    return (docs.filter(draw("doc_id") < share).select(F.explode(tagged_words(F.col("text"))).alias("s"))
            .select("s.words", "s.tags").orderBy(F.xxhash64("words"), "words").limit(rows))


def privacy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the well-formed, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    find = personal_data(spark, example_sequences(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("formed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = docs.select("doc_id", find(F.col("text")).alias("spans"))
    formed = F.filter("spans", lambda s: ~s["learned"])
    return (found.withColumn("formed", formed)
            .select("doc_id", *map(count, KINDS),
                    F.sha2(listed(F.col("formed")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                    F.size("spans").cast("long").alias("n_spans")))
