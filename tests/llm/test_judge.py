"""Language, personal data, quality and toxicity."""

import random
import re
from collections import Counter

import pandas as pd

from riskloom.llm import host_quality, language, personal_data, toxicity

SYLLABLES = {"en": ["the", "ing", "and", "ou", "sh"], "de": ["sch", "ung", "ein", "ü", "keit"], "es": ["ción", "los", "ñ", "ado", "que"]}


def sentence(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_is_learned(spark, documents, odd_documents):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, "a") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    predict = language.fit_language_model(spark, documents(rows[:200]).union(odd_documents))
    held = documents(rows[200:]).withColumn("p", predict(language.F.col("text"))).collect()
    assert sum(r["p"]["lang"] == r["lang"] for r in held) >= 98
    assert all(0 <= r["p"]["score"] <= 1 for r in held)
    odd = odd_documents.withColumn("p", predict(language.F.col("text"))).collect()
    assert {r["p"]["lang"] for r in odd if not any(map(str.isalpha, r["text"] or ""))} == {"und"}
    marks = documents([(1, "½"), (2, "² ①"), (3, "12 _ 3")])
    assert {r["p"]["lang"] for r in marks.withColumn("p", predict(language.F.col("text"))).collect()} == {"und"}
    nothing = language.fit_language_model(spark, odd_documents.limit(0))
    assert {r["p"]["lang"] for r in odd_documents.withColumn("p", nothing(language.F.col("text"))).collect()} == {"und"}


def test_pieces_hold_every_ngram_once(monkeypatch):
    text = "abcdefghij" * 7
    whole = Counter(b for runs in language.ngram_buckets(text) for b in runs.tolist())
    monkeypatch.setattr(language, "PIECE", 13)
    assert Counter(b for runs in language.ngram_buckets(text) for b in runs.tolist()) == whole


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_match_their_plain_form():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("aB12.@+- ()é", k=rng.randrange(40)))
        spans = [s for s in personal_data.pattern_spans(text) if s[1] < 2]
        plain = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        plain += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert spans == sorted(plain)
    # Invented numbers: the card has a right check digit, its neighbour a wrong one.
    text = "card 4111 1111 1111 1111, 4111 1111 1111 1112, call +1 (555) 010-9999 or +12"
    assert [(k, text[s:e]) for s, k, e in personal_data.pattern_spans(text)] == [(2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")]
    assert personal_data.pattern_spans("9" * 200_000 + "." + "a" * 200_000 + "@") == []


def test_tagger_adds_what_looks_alike(spark, documents, odd_documents):
    # Invented phone numbers; the last document's lacks the country code that the pattern needs.
    rows = [(i, f"please call me at +1 (555) {i:03}-{i + 1000} today or order {i} boxes") for i in range(200)]
    docs = documents(rows + [(900, "please call me at 1 (555) 123-4567 today")]).union(odd_documents)
    find = personal_data.personal_data(spark, personal_data.example_sequences(docs))
    found = {r["doc_id"]: r["s"] for r in docs.select("doc_id", find(docs["text"]).alias("s")).collect()}
    assert all([(s["kind"], s["learned"]) for s in found[i]] == [("phone", False)] for i in range(20, 200))
    assert [(s["kind"], s["learned"]) for s in found[900]] == [("phone", True)]
    empty = personal_data.personal_data(spark, personal_data.example_sequences(docs.limit(0)))
    assert docs.select(empty(docs["text"]).alias("s")).filter("size(s) > 0").count() == 200


def test_tagged_runs_lose_only_what_is_found_already():
    def added(text, kind):
        words = [m.span() for m in re.finditer(r"\S+", text)]
        tags = personal_data.np.full(len(words), personal_data.KINDS.index(kind) + 1)
        return [text[s:e] for s, _, e in personal_data._added(text, words, tags, personal_data.checked_spans(text))]
    # Invented numbers and addresses; the patterns find those with a plus sign and the valid address.
    assert added("1 (555) 010-7777, +1 (555) 010-9999, 1 (555) 010-8888", "phone") == ["1 (555) 010-7777", "1 (555) 010-8888"]
    assert added("+1 (555) 010-9999/555-0108", "phone") == ["/555-0108"]
    assert added("0049 30 12345678", "phone") == ["0049 30 12345678"]
    assert added("0049 30 12345678", "card") == added("10.0.0.1:8080", "ip") == added("+1 (555) 010-9999", "phone") == []


def test_long_runs_are_tagged_without_gaps():
    for count in range(1, 200):
        parts = list(personal_data.overlapping(count))
        assert [i for _, _, first, last in parts for i in range(first, last)] == list(range(count))
        assert all(start <= first < last <= stop <= start + personal_data.SEQUENCE_WORDS for start, stop, first, last in parts)
    # Whole words are taken, however long, and near stretches are one run.
    text = "x" * 500 + "1 " + "word " * 30 + "a@b " + "longword" * 40 + " 7 " + "word " * 60 + "8"
    runs = [[text[s:e] for s, e in run] for run in personal_data.word_runs(text)]
    assert all(word in text.split() for run in runs for word in run)
    assert [sum(any(c in "0123456789@" for c in word) for word in run) for run in runs] == [1, 2, 1]


def test_numbers_in_long_lists_stay_whole(documents):
    # Invented phone numbers in one long list; every third lacks the country code that the pattern needs.
    texts = [" ".join(f"call {'' if i % 3 else '+'}1 (555) {i:03}-{1000 + i} now" for i in range(at, at + 40)) for at in range(60)]
    docs = documents(list(enumerate(texts)))
    find = personal_data.personal_data(docs.sparkSession, personal_data.example_sequences(docs.withColumn(
        "text", personal_data.F.regexp_replace("text", r"call 1", "call +1"))))
    for row in docs.select("text", find(docs["text"]).alias("s")).collect():
        found = [row["text"][s["start"]:s["end"]] for s in row["s"]]
        assert found == re.findall(r"\+?1 \(555\) \d{3}-\d{4}", row["text"])


def test_viterbi_finds_the_best_path():
    rng = personal_data.np.random.default_rng(3)
    emit, move = rng.normal(size=(personal_data.FEATURES, 5)), rng.normal(size=(5, 5))
    sequences = [rng.integers(0, personal_data.FEATURES, (n, 6)) for n in (1, 4, 5)]
    for sequence, tags in zip(sequences, personal_data.viterbi(emit, move, sequences)):
        score = emit[sequence].sum(1)

        def total(path):
            return sum(score[range(len(path)), path]) + sum(move[a, b] for a, b in zip(path, path[1:]))
        paths = personal_data.np.ndindex(*[5] * len(sequence))
        assert abs(total(tags.tolist()) - max(map(total, map(list, paths)))) < 1e-9


def plain_measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counts():
    rng = random.Random(4)
    texts = [None, "", "a a a", "a a a a", "x y \x1cz\n\n \n"] + ["".join(rng.choices("ab \n#é", k=rng.randrange(80))) for _ in range(3000)]
    assert [host_quality.measure(t) for t in texts] == [plain_measure(t) for t in texts]


def test_bad_hosts_take_their_documents_along(documents, odd_documents):
    def good(i):
        return " ".join(f"w{i}x{k}" for k in range(80))
    rows = [(i, good(i), "en", f"h{i % 8}") for i in range(800)]
    rows += [(1000 + i, "spam " * 90 if i else good(i), "en", "bad") for i in range(100)] + [(2000, "few words", "en", "tiny"), (2001, good(1), "en", "tiny")]
    kept = {r["doc_id"]: r["kept"] for r in host_quality.judge_documents(documents(rows)).collect()}
    assert all(kept[i] for i in range(800)) and not kept[1000] and not kept[2000] and kept[2001]
    assert host_quality.judge_documents(odd_documents).count() == odd_documents.count()
    assert host_quality.judge_documents(odd_documents.limit(0)).count() == 0


def plain_rates(hosts):
    """Shrunken failure rates of hosts (failures, documents), from the moments of a beta-binomial."""
    docs, mean = sum(n for _, n in hosts), sum(f for f, _ in hosts) / sum(n for _, n in hosts)
    deviation = sum(n * (f / n - mean) ** 2 for f, n in hosts) / (mean * (1 - mean))
    possible = sum(n * (1 - n / docs) for _, n in hosts) - (len(hosts) - 1)
    overlap = (deviation - (len(hosts) - 1)) / possible if possible > 0 else 0
    weight = min(max(1 / overlap - 1, 1), 1e6) if overlap > 0 else 1e6
    return [(f + mean * weight) / (n + weight) for f, n in hosts]


def test_host_rates_are_shrunk_by_what_hosts_have_in_common(spark):
    rng = random.Random(11)
    tables = [[(int(i < 20), 1) for i in range(400)],
              [(sum(rng.random() < chance for _ in range(n)), n) for chance, n in ((rng.betavariate(1, 6), rng.randint(1, 60)) for _ in range(80))],
              [(3, 10)]]
    for hosts in tables:
        rows = [(i, f"h{h}", k < f) for h, (f, n) in enumerate(hosts) for i, k in enumerate(range(n))]
        checked = spark.createDataFrame(rows, "doc_id long, host string, short boolean").withColumns(
            {name: host_quality.F.lit(False) for name in host_quality.rules() if name != "short"})
        got = {r["host"]: r for r in host_quality.host_verdicts(checked).collect()}
        for h, rate in enumerate(plain_rates(hosts)):
            assert abs(got[f"h{h}"]["short_rate"] - rate) < 1e-6 and got[f"h{h}"]["host_rejected"] == (rate > 0.5)
    assert max(plain_rates(tables[0])) < 0.06


def test_toxic_wording_is_learned(spark, documents, odd_documents):
    # Invented insults: "grobnak" is a stem that takes any ending.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        words, bad = sentence(rng, "en" if i % 2 else "de", 100).split(), i % 5 == 0
        if bad:
            for _ in range(5):
                words[rng.randrange(100)] = "grobnak" + "".join(rng.choices("aeiou", k=3))
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs = documents(rows).union(odd_documents)
    known = spark.createDataFrame(labels[:600] + [(None, 1), (3, None), (5, 1)], "doc_id long, toxic int")
    score = toxicity.fit_scorer(spark, docs, known)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", score(docs["text"]).alias("s")).collect()}
    right = sum((got[i] >= toxicity.THRESHOLD) == bool(bad) for i, bad in labels[600:])
    assert right >= 290 and all(0 <= s <= 1 for s in got.values())
    assert toxicity.drop_toxic(spark, docs, known.limit(0)).count() == docs.count()


def test_lexicon_falls_back_to_stems():
    lexicon = toxicity.Lexicon({"scumbag": 5.0, "scumble": 0.0}, {"scum": 3.0})
    assert [lexicon[w] for w in ("scumbag", "scumble", "scummy", "other")] == [5.0, 0.0, 3.0, 0.0]
    assert pd.Series([None, ""]).map(lexicon.rate).tolist() == [0.0, 0.0]


def test_few_labels_reject_nothing(spark, documents):
    rng = random.Random(8)
    docs = documents([(i, sentence(rng, "en", 80)) for i in range(40)])
    for count in (1, 2, 4, 10):
        labels = spark.createDataFrame([(i, i % 2) for i in range(count)], "doc_id long, toxic int")
        score = toxicity.fit_scorer(spark, docs, labels)
        assert all(0 <= row["s"] <= 1 for row in docs.select(score(docs["text"]).alias("s")).collect())
        assert toxicity.drop_toxic(spark, docs, labels).count() >= 35
