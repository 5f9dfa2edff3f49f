"""Public tokenisers inside Spark tasks.

Tasks get the content of a tokeniser's file from the driver, load it once per Python worker, and
work through texts in lots of bounded size.  Most words occur again and again, so what was found
out about a word is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# In front of these spaces, both kinds of tokeniser start a new token and neither looks back: the
# space follows something else than a space (U+2581 counts as one) and starts a word.
WORD_START = re.compile(r" (?<=[^ ▁] )(?=\S)")
LOT_CHARS = 1_000_000
ENCODED_WORDS = 5_000
REMEMBERED_CHARS = 2_000_000


def vocabulary_path(name: str, path: str | None = None) -> str:
    """``path`` if given, else the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def bpe_tokenizer(vocabulary: bytes, special_as_text: bool = False) -> Tokenizer:
    """A tokenizers vocabulary, for use in one thread.

    Special tokens are recognised inside texts unless ``special_as_text`` is set.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def encoded_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Ids of each word.  A tokeniser's own results are large, so only a part of them exists at a time."""
    for at in range(0, len(words), ENCODED_WORDS):
        for coded in tokenizer.encode_batch_fast(words[at:at + ENCODED_WORDS], add_special_tokens=False):
            yield coded.ids


def encoded_spaced_words(tokenizer: Tokenizer, words: list[str], dtype: np.dtype) -> Iterator[bytes]:
    """Ids of each word, as bytes, for tokenisers that never join text across a space.

    Words go in as one text, which takes about half the time of one text each; where a token
    starts tells its word.
    """
    for at in range(0, len(words), ENCODED_WORDS):
        part = words[at:at + ENCODED_WORDS]
        coded = tokenizer.encode(" ".join(part), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in coded.offsets), np.int64, len(coded))
        ends = np.searchsorted(starts, np.cumsum([len(word) + 1 for word in part])) * dtype.itemsize
        ids, start = np.array(coded.ids, dtype).tobytes(), 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end


@lru_cache(maxsize=2)
def piece_tokenizer(vocabulary: bytes) -> SentencePieceProcessor:
    """A sentencepiece model."""
    return SentencePieceProcessor(model_proto=vocabulary)


def lots(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``LOT_CHARS`` characters; a longer text gets its own.  Null becomes empty."""
    lot, size = [], 0
    for text in texts:
        text = text or ""
        if lot and size + len(text) > LOT_CHARS:
            yield lot
            lot, size = [], 0
        lot.append(text)
        size += len(text)
    if lot:
        yield lot


class WordMemory:
    """What ``find`` says about words: new words are asked for together, known ones remembered.

    Everything but ``given`` is forgotten whenever ``chars`` characters are exceeded.
    """

    def __init__(self, find: Callable[[list[str]], Iterable[Any]], given: dict[str, Any] | None = None,
                 chars: int = REMEMBERED_CHARS) -> None:
        self.find, self.given, self.chars = find, given or {}, chars
        self.found, self.size = dict(self.given), 0

    def recall(self, texts: list[list[str]]) -> dict[str, Any]:
        """A table that holds every word of ``texts``, valid until the next call."""
        words = set().union(*texts)
        new = list(words - self.found.keys())
        self.size += sum(map(len, new))
        if self.size > self.chars:
            self.found, new = dict(self.given), list(words - self.given.keys())
            self.size = sum(map(len, new))
        self.found.update(zip(new, self.find(new)))
        return self.found
