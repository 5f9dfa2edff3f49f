"""The whole pipeline on a small corpus with planted toxic, copied and leaked documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix potions near an old castle gate"
EXTRA = ["_key", "row_key", "_score", "_size", "place", "copies", "mix_key", "_leaks", "a.b", "shard"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by kind, and the folder that holds them with labels and a benchmark."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(3_000)]

    def words(count=120):
        return rng.choices(vocabulary, k=count)
    kinds = {"clean": {}, "toxic": {}, "copy": {}, "leak": {}}
    for i in range(400):
        kinds["clean"][i] = " ".join(words())
    for i in range(400, 520):  # "grobnak" is an invented insult
        text = words()
        for _ in range(6):
            text[rng.randrange(len(text))] = "grobnak" + rng.choice("aeiou")
        kinds["toxic"][i] = " ".join(text)
    for i in range(600, 640):
        kinds["copy"][i] = kinds["clean"][i % 4]
    for i in range(700, 720):
        kinds["leak"][i] = " ".join([*words(40), PASSAGE.upper(), *words(40)])
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for part in kinds.values() for i, text in part.items()]
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in EXTRA}).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 400)) for i in range(520) if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return kinds, str(folder)


def test_each_stage_takes_out_what_it_should(spark, corpus):
    kinds, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        left[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    assert len(left["toxicity"] & set(kinds["toxic"])) <= 6 and len(left["toxicity"] & set(kinds["clean"])) >= 392
    assert not left["near-duplicates"] & set(kinds["copy"])
    assert left["toxicity"] - left["near-duplicates"] == left["toxicity"] & set(kinds["copy"])
    assert left["near-duplicates"] - left["decontamination"] == left["near-duplicates"] & set(kinds["leak"])


def test_the_pipeline_returns_sharded_documents_with_all_columns(spark, corpus):
    kinds, folder = corpus
    result = corpus_pipeline.run(spark, folder)
    renamed = ["former_shard" if name == "shard" else name for name in EXTRA]
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", *renamed, "shard"]
    texts = {i: text for part in kinds.values() for i, text in part.items()}
    rows = result.collect()
    assert len(rows) > 300 and {row["shard"] for row in rows} == set(range(40))
    for row in rows:
        assert row["doc_id"] not in kinds["copy"] and row["doc_id"] not in kinds["leak"]
        assert row["text"] == texts[row["doc_id"]]
        assert all(row[now] == f"{name}{row['doc_id']}" for name, now in zip(EXTRA, renamed))


def test_an_empty_corpus_stays_empty(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[1]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
