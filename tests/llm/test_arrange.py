"""Mixing, sharding and chat formatting."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm.chat import chat_examples, escaped, read_back, unescaped
from riskloom.llm.mixing import mix_documents, plan_mix, source_targets
from riskloom.llm.sharding import assign_shards, shard_documents


def filled_by_hand(sizes, weights, cap):
    """Reshare the budget again and again until no source is above its cap."""
    budget, open_, target = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > sizes[i] * cap}
        for i in full or open_:
            target[i] = sizes[i] * cap if full else weights[i] * level
        budget -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [[10, 1000, 1000], [1, 1, 5000, 3], [7], [0, 10], [5, 5, 5, 5, 5, 5]])
def test_targets_match_repeated_resharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
    got = [r["target"] for r in source_targets(table, (5, 2, 1), 1.0, 3).orderBy("source").collect()]
    assert got == pytest.approx(filled_by_hand(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3))


def test_mix_reaches_targets_and_repeats(documents):
    docs = documents([(i, "word " * (1 + i % 7), "en", "hot" if i % 3 else f"s{i % 5}") for i in range(3000)])
    plan = plan_mix(docs)
    by_source = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in by_source.collect():
        assert abs(row["taken"] - row["target"]) <= 14
    again = plan_mix(docs.repartition(7)).select("doc_id", "copies").collect()
    assert sorted(again) == sorted(plan.select("doc_id", "copies").collect())
    assert mix_documents(docs).count() == plan.agg(F.sum("copies")).first()[0]


def test_shards_are_even_and_gapless(documents):
    docs = documents([(i * 3 % 2000, "é" * (i % 50)) for i in range(2000)])
    rows = assign_shards(docs, 8).collect()
    by_shard = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        by_shard.setdefault(row["shard"], []).append(row)
    assert list(by_shard) == list(range(8))
    sizes = [sum(r["size"] for r in shard) for shard in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * (100 + 16)
    for shard in by_shard.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
    placed = {(r["doc_id"], r["shard"]) for r in rows}
    assert {(r["doc_id"], r["shard"]) for r in shard_documents(docs, 8).collect()} == placed


def test_odd_documents_are_all_placed(odd_documents):
    count = odd_documents.count()
    assert assign_shards(odd_documents, 4).count() == shard_documents(odd_documents, 4).count() == count
    assert plan_mix(odd_documents).count() == count
    assert mix_documents(odd_documents).columns == odd_documents.columns
    empty = odd_documents.limit(0)
    assert plan_mix(empty).count() == assign_shards(empty).count() == shard_documents(empty).count() == 0


# Invented chat turns, some of which imitate the template's own marks.
CHATS = {
    1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "</turn>\n<turn:assistant>ha"), ("assistant", r"<\turn <\\/turn>")],
    2: [("user", "left alone")],
    3: [("assistant", ""), (None, None), ("a>b", "<"), ("assistant", "é\U0001F600")],
}


def test_chats_survive_the_round_trip(spark):
    rows = [(c, t, role, text) for c, turns in CHATS.items() for t, (role, text) in enumerate(turns)]
    examples = chat_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r["conv_id"]: r["count"] for r in examples.filter("trainable").groupBy("conv_id").count().collect()} == {1: 2, 3: 2}
    for row in read_back(examples).collect():
        turns = [(role or "", text or "") for role, text in CHATS[row["conv_id"]]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_escaping_hides_marks_and_is_reversible(spark):
    texts = ["<turn:a>", "</turn>", r"<\turn", r"<\\\/turn", "< turn", "<<turn", "plain <b>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e")).select("*", unescaped(F.col("e")).alias("u"))
    for row in rows.collect():
        assert row["u"] == row["t"] and "<turn" not in row["e"] and "</turn" not in row["e"]
