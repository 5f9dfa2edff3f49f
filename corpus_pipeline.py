"""Turn raw documents into sharded training data.

Each stage takes (spark, docs, data_dir) and returns what it keeps with the columns of
``documents``; the last adds each document's shard.  Stages are independent of each other
and can be stored in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.common import read_table
from riskloom.llm.decontamination import drop_leaks
from riskloom.llm.mixing import mix_documents
from riskloom.llm.sharding import shard_documents
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that score as toxic under models fitted on the labelled ones."""
    return drop_toxic(spark, docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an evaluation benchmark."""
    return drop_leaks(spark, docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document one of forty shards of equal size."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        # Later stages read their input more than once; a checkpoint keeps earlier ones from running again.
        docs = stage(spark, docs, data_dir).checkpoint()
    return docs
