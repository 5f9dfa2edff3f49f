"""Near-duplicate groups and benchmark passages against plain comparisons."""

import random
import re
import tracemalloc

import pytest
import xxhash

from riskloom.llm import decontamination
from riskloom.llm.decontamination import PassageIndex, drop_leaks, find_leaks
from riskloom.llm.simhash import connected, drop_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(documents, odd_documents):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.randint(1, 200))] for _ in range(60)]
    texts = []
    for words in base:
        for _ in range(6):  # copies with a word or two changed
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "zz"
            texts.append(" ".join(copy))
    docs = documents(list(enumerate(texts, 100))).union(odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"]))
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    wanted = roots(rows, [(a, b) for a in rows for b in rows if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == wanted
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == sorted(set(wanted.values()))


def test_long_chains_become_one_group(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "node long, peer long")
    assert {r["node"]: r["root"] for r in connected(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_near_duplicates_of_odd_tables(odd_documents):
    assert near_duplicate_groups(odd_documents).count() == odd_documents.count()
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0
    assert fingerprint(None) == fingerprint(" ") == 0


def test_missing_and_repeated_ids_keep_one_row_of_each_group(documents):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(12)]
    rows = [(None, text) for text in texts[:6]] + [(1, text) for text in texts[4:9]] + [(2, text) for text in texts[7:]]
    kept = drop_near_duplicates(documents(rows + rows[:3])).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    # A group takes its smallest id, and a null only if it has no other.
    assert {r["text"]: r["doc_id"] for r in kept} == dict(zip(texts, [None] * 4 + [1] * 5 + [2] * 3))


PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potions near an old castle gate"


def plain_distance(a, b):
    """Fewest edits from a to any part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("edits", [0, 1, 3, 6, 8, 12, 30])
def test_edited_passages_are_found_up_to_the_budget(edits):
    rng = random.Random(edits)
    letters = re.sub(r"\W", "", PASSAGE).lower()
    for _ in range(20):
        copy = list(letters)
        for _ in range(edits):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice(["", "q", copy[at] + "v"])
        noise = ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(2)]
        text = noise[0] + "".join(copy) + noise[1]
        distance = plain_distance(letters, text.replace(" ", ""))
        found = PassageIndex([(7, PASSAGE)]).find(text)
        assert [hit[3] for hit in found] == ([distance] if distance <= len(letters) // 10 else [])


def test_copied_parts_of_long_items_are_found():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    index = PassageIndex([(7, " ".join(words)), (8, PASSAGE)])
    for at in range(0, 341, 17):
        text = "Before it. " + " ".join(words[at:at + 45]) + " After it."
        (hit,) = index.find(text)
        assert hit[0] == 7 and hit[3] == 0 and text[hit[1]:hit[2]] in " ".join(words)
    assert index.find(" ".join(words)) == [(7, 0, len(" ".join(words)), 0)]
    assert index.find(" ".join(words[:20])) == []


@pytest.mark.parametrize("size", [46, 60, 61, 90])
def test_copied_parts_are_found_whatever_the_length_of_the_item(size):
    rng = random.Random(size)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(size)]
    index = PassageIndex([(7, " ".join(words))])
    for at in range(size - 44):
        assert index.find("Before it. " + " ".join(words[at:at + 45]) + " After it.")[0][0] == 7


def test_matches_do_not_depend_on_how_many_are_counted_together(monkeypatch):
    rng = random.Random(12)
    passages = [(i, "".join(rng.choices("ab", weights=(9, 1), k=60))) for i in range(4)] + [(50, "a" * 100)]
    texts = ["".join(rng.choices("ab", weights=(9, 1), k=600)) for _ in range(2)] + ["a" * 3_000, " ".join(p for _, p in passages)]
    index = PassageIndex(passages)
    at_once = [index.find(text) for text in texts]
    monkeypatch.setattr(decontamination, "MATCHES", 500)
    assert [index.find(text) for text in texts] == at_once and at_once[-1]


def test_repetitive_texts_need_little_memory():
    index = PassageIndex([(1, "0" * 300)])
    tracemalloc.start()
    found = index.find("0" * 1_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and found[0] == (1, 0, 300, 0) and len(found) > 2_500


def test_passage_spans_ignore_case_and_marks(spark, documents, odd_documents):
    bench = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "short"), (1, PASSAGE)], "item_id long, text string")
    text = "Before it. " + PASSAGE.upper().replace(" ", " - ") + "! After \U0001F600."
    docs = documents([(5, text), (6, "nothing here"), (7, None)]).union(odd_documents)
    (leak,) = find_leaks(spark, docs, bench).collect()
    assert (leak["doc_id"], leak["item_id"], leak["edits"]) == (5, 1, 0)
    assert text[leak["start"]:leak["end"]] == PASSAGE.upper().replace(" ", " - ")
    assert drop_leaks(spark, docs, bench).count() == docs.count() - 1
    assert drop_leaks(spark, docs, bench.limit(0)).count() == docs.count()
