"""Token counts and token alignment, compared with the tokenisers run over whole texts."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import token_alignment, token_counts
from riskloom.llm.token_alignment import Fragment, TokenPair, combine, combine_all, cut_text
from riskloom.llm.vocabularies import read_vocabulary, vocabulary_path
from riskloom.session import run_folder

# Made-up pieces that tokenisers treat in special ways; random texts are built from them.
PIECES = ["a", "b", " ", " ", "  ", "\n", "\t", "é", "the", " the", "漢", "\0", "<s>", "<|endoftext|>", " ", "1", ".",
          " .", "'s", "'", "\x1c", "\r", "ing", "\U0001f600", "word"]


def random_texts(count, pieces=PIECES):
    rng = random.Random(5)
    return ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=vocabulary_path(token_counts.VOCABULARY))


@pytest.fixture(scope="module")
def pair():
    return TokenPair(*(read_vocabulary(vocabulary_path(name)) for name in
                       (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)))


@pytest.fixture(scope="module")
def byte_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary_path(token_alignment.BYTE_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole_alignment(byte_tokenizer, model, text):
    """Token numbers, links and groups of a text, from its tokens as a whole."""
    a = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    b = model.encode(text)
    # Each character of a byte-level token is one byte.
    ends_a = list(accumulate(map(len, a.tokens)))
    ends_b = list(accumulate(1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode()) for i in b))
    groups, links, before = [], [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        sides = [[i for i, e in zip(ids, ends) if before < e <= end] for ids, ends in ((a.ids, ends_a), (b, ends_b))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        links.append((sides[0][-1], sides[1][-1]))
        before = end
    return len(a.ids), len(b), links, ";".join(groups)


def written(fragment):
    return ";".join(filter(None, [f"{fragment.head_a}|{fragment.head_b}", fragment.closed]))


def test_counts_equal_whole_texts(spark, documents, odd_documents, model):
    texts = [None, *random_texts(3000, [*PIECES, "▁"])]
    for docs in (odd_documents, documents(enumerate(texts))):
        got = token_counts.count_tokens(docs, limit=5)
        rows = docs.collect()
        assert Counter(map(tuple, got.collect())) == Counter(
            (r["doc_id"], len((r["text"] or "").encode()), n := len(model.encode(r["text"] or "")), n > 5) for r in rows)
    assert token_counts.count_tokens(odd_documents.limit(0)).count() == 0


def test_proven_words_are_one_token(model):
    whole = token_counts.whole_tokens(model)
    assert len(whole) > 1000 and all(len(ids) == 1 for ids in model.encode(whole))


@pytest.mark.parametrize("size", [1, 3, 10])
def test_ranges_combine_to_the_whole_text(pair, byte_tokenizer, model, size):
    rng = random.Random(size)
    for text in filter(None, random_texts(400)):
        parts = list(pair.fragments(*zip(*cut_text(text, size))))
        n_a, n_b, links, groups = whole_alignment(byte_tokenizer, model, text)
        at = rng.randint(0, len(parts))
        for whole in (combine_all(parts), combine(combine_all(parts[:at]), combine_all(parts[at:]))):
            assert (whole.n_a, whole.n_b, written(whole), whole.tail_a, whole.tail_b) == (n_a, n_b, groups, "", "")
            assert len(whole.links) == 8 * len(links)


def test_empty_fragment_changes_nothing():
    some = Fragment(1, 2, b"x", "1", "2", None)
    assert combine(Fragment(), some) == combine(some, Fragment()) == some


def test_alignment_equals_whole_texts(spark, documents, odd_documents, byte_tokenizer, model):
    texts = [*random_texts(300), "a▁b", "the word " * 700, "漢字" * 300]
    docs = documents(enumerate(texts)).union(odd_documents)
    got = token_alignment.align_tokens(docs.repartition(3).checkpoint(), run_folder(spark, "token_links_test"), range_chars=40)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    aligned = [whole_alignment(byte_tokenizer, model, text) if text and "▁" not in text else (0, 0, [], None) for _, text in rows]
    counts = Counter(link for _, _, links, _ in aligned for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert Counter(map(tuple, got.collect())) == Counter(
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[link] == most[link[1]] for link in links),
         sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for (doc_id, _), (n_a, n_b, links, groups) in zip(rows, aligned))


def test_alignment_of_no_documents(spark, odd_documents):
    assert token_alignment.align_tokens(odd_documents.limit(0), run_folder(spark, "token_links_test")).count() == 0
