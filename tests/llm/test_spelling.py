"""Spelling variants, compared with a plain search over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm import spelling


def one_edit(a, b):
    """Whether a inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    small = {capital: capital + 32 for capital in range(65, 91)}
    counts = Counter(run.translate(small) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        if others and counts[best := min(others, key=lambda w: (-counts[w], w))] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word)))
            for word, n in counts.items()}


@pytest.mark.parametrize("tile_words", [4, 512])
def test_variants_equal_a_plain_search(spark, documents, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    rng = random.Random(3)
    # Made-up words over few letters, so that many are near each other and counts tie.
    words = ["".join(rng.choices("abÉß", k=rng.randint(4, 9))) for _ in range(150)] + ["Haus", "straße", "Strasse"]
    texts = [" ".join(rng.choices(words, k=60)) + "," for _ in range(60)] + ["longer" * 500] * 3 + ["longer" * 500 + "r"] * 7
    docs = documents(enumerate(texts))
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_variants(texts)


def test_chains_of_forms_end_at_the_commonest(spark, documents):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbbb"]
    texts = [" ".join([word] * 3 * 2**i) for i, word in enumerate(chain)]
    roots = {row["word"]: row["root"] for row in spelling.spelling_variants(documents(enumerate(texts))).collect()}
    assert roots == dict.fromkeys(chain, chain[-1])


def test_odd_and_empty_tables(spark, odd_documents):
    got = spelling.spelling_variants(odd_documents)
    assert set(map(tuple, got.collect())) == plain_variants([row["text"] for row in odd_documents.collect()])
    assert spelling.spelling_variants(odd_documents.limit(0)).count() == 0
