"""Token files: exact round trips, damage, and order."""

import os
import resource
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import token_files, vocabularies
from riskloom.llm.vocabularies import read_vocabulary
from riskloom.session import run_folder


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


@pytest.mark.parametrize("kind", ["even", "skewed", "constant", "largest", "periodic"])
def test_blocks_survive_the_round_trip(kind):
    rng = np.random.default_rng(0)
    ids = {"even": rng.integers(0, 1 << 16, (5, 700)), "skewed": np.minimum(rng.zipf(1.2, (5, 700)), 65_535),
           "constant": np.zeros((5, 700)), "largest": np.full((5, 700), 65_535), "periodic": np.tile(np.arange(7) * 999, (5, 100))}[kind].astype(np.uint16)
    coded = token_files.encode_blocks(ids)
    assert (token_files.decode_blocks(coded, 700) == ids).all()
    if kind in ("constant", "periodic"):
        assert sum(map(len, coded)) < ids.nbytes / 5


def test_files_hold_exact_ids_in_order(spark, odd_documents, vocabulary_file, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 3000)
    path = run_folder(spark, "token_files_test")
    token_files.write_token_files(spark, odd_documents, path, vocabulary_file)
    tokenizer = Tokenizer.from_file(vocabulary_file)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    # Documents with one id may come in any order.
    expected = []
    for doc in odd_documents.collect():
        ids = np.array(tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc["doc_id"], len(ids), zlib.crc32(ids)))
    assert Counter((row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in got) == Counter(expected)
    assert [row["doc_id"] for row in got] == sorted((row[0] for row in expected), key=lambda i: (i is None, i or 0))
    assert [row["start"] for row in got] == [0, *accumulate(row["n_tokens"] for row in got)][:-1]


def test_wide_ids_survive():
    documents = [np.array([1 << 20, 3, 70_000], "<u4"), np.array([2], "<u4")]
    (segment,) = token_files._pack(0, [1, 2], documents).to_pylist()
    assert [list(ids) for ids in token_files.unpack(segment["lengths"], segment["blocks"], segment["id_bytes"])] == [[1 << 20, 3, 70_000], [2]]


def test_new_words_are_encoded_together(vocabulary_file, monkeypatch):
    # Made-up words: accents apart from their letters, other blanks, special tokens, and nothing at all.
    words = ["It's", "", "e\u0301t\u00e9", "\u0301", "a\tb\r", "<|endoftext|>", "x<|startoftext|>y", "", "\U0001F600!", "12", "\u3000"]
    calls, tokenizer = [], Tokenizer.from_file(vocabulary_file)

    class Counting:
        def encode(self, text, **settings):
            calls.append(text)
            return tokenizer.encode(text, **settings)

    monkeypatch.setattr(vocabularies, "ENCODED_WORDS", 6)
    got = list(vocabularies.encoded_spaced_words(Counting(), words, np.dtype("<u2")))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert len(calls) == 2


def test_a_worker_keeps_its_words(vocabulary_file):
    first = token_files.word_encoder(read_vocabulary(vocabulary_file))
    list(first.encode(pa.array(["some words"])))
    assert "words" in token_files.word_encoder(read_vocabulary(vocabulary_file)).memory.found


def test_memory_stays_bounded_for_new_words(vocabulary_file):
    rng = np.random.default_rng(1)
    # Made-up texts of five million letters in which hardly any word occurs twice.
    letters = rng.integers(97, 123, 5_000_000).astype(np.uint8)
    letters[::9] = 32
    texts = pa.array([letters.tobytes().decode()[at:at + 250_000] for at in range(0, 5_000_000, 250_000)])
    encoder = token_files.WordEncoder(read_vocabulary(vocabulary_file))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert sum(map(len, encoder.encode(texts))) > 1_000_000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000  # KB


def test_damage_is_noticed():
    ids = np.arange(token_files.BLOCK_IDS, dtype=np.uint16)
    (data,) = token_files.encode_blocks(ids[None])
    block = {"checksum": zlib.crc32(ids), "data": data}
    assert (token_files.unpack([len(ids)], [block])[0] == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack([len(ids)], [block | {"data": data[:100] + b"\0\0" + data[102:]}])


def test_empty_tables_give_empty_files(spark, odd_documents, vocabulary_file):
    path = run_folder(spark, "token_files_test")
    token_files.write_token_files(spark, odd_documents.limit(0), path, vocabulary_file)
    assert token_files.read_token_files(spark, path).count() == 0
